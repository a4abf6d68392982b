-- Weekday name of every payment's day.
SELECT shop_id, "timestamp", dayname(CAST("timestamp" AS DATE)) AS "DoW" FROM user_pay
