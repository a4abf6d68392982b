-- Payments and distinct paying users per shop and day.
SELECT shop_id, CAST("timestamp" AS DATE) AS date, count(*) AS pay_events, count(DISTINCT user_id) AS payers
FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
