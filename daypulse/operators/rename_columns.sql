-- First and last payment day per shop.
SELECT shop_id, min(CAST("timestamp" AS DATE)) AS first_date, max(CAST("timestamp" AS DATE)) AS last_date
FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY shop_id
