-- Day of month of every payment's day.
SELECT shop_id, "timestamp", CAST(day(CAST("timestamp" AS DATE)) AS INTEGER) AS day FROM user_pay
