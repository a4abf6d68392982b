-- First and last payment day per shop.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT shop_id, min(d) AS first_date, max(d) AS last_date, CAST(max(d) - min(d) AS INTEGER) AS span_days
FROM p GROUP BY shop_id
