-- Whole days between each shop's first and last payment day.
SELECT shop_id, min(CAST("timestamp" AS DATE)) AS first_date, max(CAST("timestamp" AS DATE)) AS last_date,
       CAST(max(CAST("timestamp" AS DATE)) - min(CAST("timestamp" AS DATE)) AS INTEGER) AS days
FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY shop_id
