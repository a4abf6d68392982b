-- Payments against the same weekday a week earlier.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT b.shop_id, b.d AS date, b.n AS pay_events, w.n AS pay_week_ago, b.n - w.n AS pay_change
FROM p b LEFT JOIN p w ON w.shop_id = b.shop_id AND w.d = b.d - 7
