-- Month of every payment's day.
SELECT shop_id, "timestamp", CAST(month(CAST("timestamp" AS DATE)) AS INTEGER) AS month FROM user_pay
