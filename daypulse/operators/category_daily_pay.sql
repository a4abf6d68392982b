-- Daily payments and paying shops per category pair.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
c AS (SELECT DISTINCT shop_id, category1, category2 FROM shop_info)
SELECT c.category1, c.category2, p.d AS date, CAST(sum(p.n) AS BIGINT) AS pay_events, count(DISTINCT p.shop_id) AS shops
FROM p JOIN c USING (shop_id) GROUP BY 1, 2, 3
