-- Payments of shop 1 on 2024-02-29.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT shop_id, d AS date, n AS nevents FROM p WHERE shop_id = 1 AND d = DATE '2024-02-29'
