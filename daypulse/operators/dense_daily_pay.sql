-- Every day of each shop's payment span with counts, 0 when absent.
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
),
s AS (SELECT shop_id, min(d) AS first_d, max(d) AS last_d FROM p GROUP BY shop_id),
g AS (SELECT shop_id, CAST(unnest(generate_series(first_d, last_d, INTERVAL 1 DAY)) AS DATE) AS d FROM s)
SELECT g.shop_id, g.d AS date, COALESCE(r.pay_events, 0) AS pay_events, COALESCE(r.view_events, 0) AS view_events
FROM g LEFT JOIN r ON r.shop_id = g.shop_id AND r.d = g.d
