-- Each payment day with the days 1, 7 and 14 days before it.
SELECT DISTINCT shop_id, CAST("timestamp" AS DATE) AS date,
       CAST("timestamp" AS DATE) - 1 AS day_before, CAST("timestamp" AS DATE) - 7 AS week_before,
       CAST("timestamp" AS DATE) - 14 AS two_weeks_before
FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
