-- Payment days more than 15 days after the shop's first payment day.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
), s AS (SELECT shop_id, min(d) AS first_d FROM p GROUP BY shop_id)
SELECT p.shop_id, p.d AS date, p.n AS nevents, s.first_d AS first_date
FROM p JOIN s USING (shop_id) WHERE p.d - s.first_d > 15
