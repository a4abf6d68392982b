-- Calendar year of every payment's day.
SELECT shop_id, "timestamp", CAST(year(CAST("timestamp" AS DATE)) AS INTEGER) AS year FROM user_pay
