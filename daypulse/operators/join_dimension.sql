-- Daily payments joined with every directory row of the shop.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT p.shop_id, p.d AS date, p.n AS nevents, s.city_name, s.location_id, s.per_pay, s.score,
       s.comment_cnt, s.shop_level, s.category1, s.category2, s.category3
FROM p JOIN shop_info s ON s.shop_id = p.shop_id
