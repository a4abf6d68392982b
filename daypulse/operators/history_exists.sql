-- Per request: payments and views present on the requested day.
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
SELECT q.request_id, q.shop_id, q.day, p.n IS NOT NULL AS has_pay, v.n IS NOT NULL AS has_view
FROM feature_requests q
LEFT JOIN p ON p.shop_id = q.shop_id AND p.d = q.day
LEFT JOIN v ON v.shop_id = q.shop_id AND v.d = q.day
