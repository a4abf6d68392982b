-- Every payment's day as an ISO string.
SELECT shop_id, "timestamp", strftime(CAST("timestamp" AS DATE), '%Y-%m-%d') AS date FROM user_pay
