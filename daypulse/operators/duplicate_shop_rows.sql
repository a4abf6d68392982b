-- Shops with several directory rows and their distinct versions.
WITH g AS (SELECT shop_id, city_name, location_id, per_pay, score, comment_cnt, shop_level,
                  category1, category2, category3, count(*) AS copies
           FROM shop_info GROUP BY ALL)
SELECT shop_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM g GROUP BY shop_id HAVING sum(copies) >= 2
