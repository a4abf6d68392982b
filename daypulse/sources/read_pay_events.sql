-- The payment log as stored.
SELECT shop_id, user_id, "timestamp", received_at FROM user_pay
