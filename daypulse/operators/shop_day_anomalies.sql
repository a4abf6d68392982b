-- Payment days at least double or at most half the mean of the same weekday over the previous four weeks, once a shop is four weeks old.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
scored AS (
  SELECT b.shop_id, b.d, b.n,
         COALESCE((SELECT sum(x.n) FROM p x WHERE x.shop_id = b.shop_id
                   AND x.d IN (b.d - 7, b.d - 14, b.d - 21, b.d - 28)), 0) / 4.0 AS baseline,
         b.d - min(b.d) OVER (PARTITION BY b.shop_id) AS age
  FROM p b
)
SELECT shop_id, d AS date, n AS pay_events, baseline AS weekday_baseline, n / baseline AS ratio
FROM scored
WHERE baseline > 0 AND age >= 28 AND (n / baseline >= 2.0 OR n / baseline <= 0.5)
