-- Invalid rows of both logs with the first failing reason.
WITH e AS (
  SELECT 'pay' AS source, shop_id, user_id, "timestamp", received_at FROM user_pay
  UNION ALL
  SELECT 'view', shop_id, user_id, "timestamp", received_at FROM user_view
), tagged AS (
  SELECT *, CASE WHEN shop_id IS NULL THEN 'null_shop'
                 WHEN "timestamp" IS NULL THEN 'null_time'
                 WHEN "timestamp" < TIMESTAMP '2023-01-01 00:00:00'
                   OR "timestamp" > TIMESTAMP '2024-06-30 23:59:59' THEN 'out_of_range' END AS reason
  FROM e
)
SELECT * FROM tagged WHERE reason IS NOT NULL
