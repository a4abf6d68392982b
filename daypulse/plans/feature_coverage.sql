-- Per shop: payment days passing each feature-table condition.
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
full_days AS (
  SELECT b.shop_id, b.d FROM p b
  WHERE (SELECT count(*) FROM r x WHERE x.shop_id = b.shop_id AND x.d BETWEEN b.d - 14 AND b.d - 1
           AND x.pay_events IS NOT NULL AND x.view_events IS NOT NULL) = 14
),
per AS (
  SELECT p.shop_id, count(*) AS pay_days,
    count(*) FILTER (WHERE s.last_d - s.first_d > 15 AND p.d - s.first_d > 15) AS warm_days,
    count(*) FILTER (WHERE s.last_d - s.first_d > 15 AND p.d - s.first_d > 15 AND f.d IS NOT NULL) AS strict_days,
    count(*) FILTER (WHERE s.last_d - s.first_d > 120 AND p.d - s.first_d > 90) AS zero_fill_days
  FROM p JOIN s USING (shop_id) LEFT JOIN full_days f ON f.shop_id = p.shop_id AND f.d = p.d
  GROUP BY p.shop_id
),
dim AS (SELECT shop_id, count(*) AS n FROM shop_info GROUP BY shop_id)
SELECT per.shop_id, pay_days, warm_days, strict_days, zero_fill_days, COALESCE(dim.n, 0) AS dim_rows
FROM per LEFT JOIN dim USING (shop_id)
