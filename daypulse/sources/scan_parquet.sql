-- The payment log as stored.
SELECT * FROM user_pay
