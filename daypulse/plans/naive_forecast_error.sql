-- Per shop: strict evaluation days and mean absolute error of two naive forecasts.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_view WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT shop_id, min(d) AS first_d, max(d) AS last_d FROM p GROUP BY shop_id),
base AS (
  SELECT b.shop_id, b.d, b.n FROM p b JOIN span s USING (shop_id)
  WHERE s.last_d - s.first_d > 15 AND b.d - s.first_d > 15
),
probes AS (SELECT shop_id, d, CAST(unnest(range(1, 15)) AS INTEGER) AS k FROM base),
hist AS (
  SELECT o.shop_id, o.d, count(x.n) AS pay_present, count(y.n) AS view_present,
         max(x.n) FILTER (WHERE o.k = 1) AS p1, max(x.n) FILTER (WHERE o.k = 7) AS p7
  FROM probes o
  LEFT JOIN p x ON x.shop_id = o.shop_id AND x.d = o.d - o.k
  LEFT JOIN v y ON y.shop_id = o.shop_id AND y.d = o.d - o.k
  GROUP BY o.shop_id, o.d
)
SELECT b.shop_id, count(*) AS days,
       avg(abs(b.n - h.p1)) AS mae_yesterday, avg(abs(b.n - h.p7)) AS mae_last_week
FROM base b JOIN hist h USING (shop_id, d)
WHERE h.pay_present = 14 AND h.view_present = 14
GROUP BY b.shop_id
