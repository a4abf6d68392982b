-- Payments and active days per shop and ISO week.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT shop_id, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(sum(n) AS BIGINT) AS pay_events, CAST(count(*) AS INTEGER) AS active_days
FROM p GROUP BY 1, 2, 3
