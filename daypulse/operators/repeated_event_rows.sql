-- Rows delivered at least twice per log, with their copies.
WITH e AS (
  SELECT 'pay' AS source, shop_id, user_id, "timestamp", received_at FROM user_pay
  UNION ALL
  SELECT 'view', shop_id, user_id, "timestamp", received_at FROM user_view
)
SELECT source, shop_id, user_id, "timestamp", received_at, count(*) AS copies
FROM e GROUP BY ALL HAVING count(*) >= 2
