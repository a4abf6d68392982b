-- Combined daily series; NULL where a series has no events.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
v AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_view
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
r AS (
  SELECT COALESCE(p.shop_id, v.shop_id) AS shop_id, COALESCE(p.d, v.d) AS d,
         p.n AS pay_events, v.n AS view_events
  FROM p FULL OUTER JOIN v ON p.shop_id = v.shop_id AND p.d = v.d
)
SELECT shop_id, d AS date, pay_events, view_events FROM r
