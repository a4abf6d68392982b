-- Payments per view on days with both.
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
SELECT p.shop_id, p.d AS date, p.n AS pay_events, v.n AS view_events, CAST(p.n AS DOUBLE) / v.n AS pay_per_view
FROM p JOIN v ON v.shop_id = p.shop_id AND v.d = p.d
