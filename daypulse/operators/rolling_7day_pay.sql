-- Seven-calendar-day trailing totals for each payment day.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
), v AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_view
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT b.shop_id, b.d AS date,
  CAST((SELECT sum(n) FROM p x WHERE x.shop_id = b.shop_id AND x.d BETWEEN b.d - 6 AND b.d) AS BIGINT) AS pay_7d,
  CAST(COALESCE((SELECT sum(n) FROM v x WHERE x.shop_id = b.shop_id AND x.d BETWEEN b.d - 6 AND b.d), 0) AS BIGINT) AS view_7d
FROM p b
