-- Per request: whether the shop has a payment on the requested day, matched through ISO strings.
WITH d AS (
  SELECT DISTINCT shop_id, strftime(CAST("timestamp" AS DATE), '%Y-%m-%d') AS iso_day
  FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT q.request_id, q.shop_id, q.day,
       EXISTS (SELECT 1 FROM d WHERE d.shop_id = q.shop_id AND CAST(d.iso_day AS DATE) = q.day) AS matched
FROM feature_requests q
