-- One row per shop, the latest by number of reviews, with the most frequent spelling of its city.
WITH named AS (SELECT *, trim(nfc_normalize(city_name)) AS spelling FROM shop_info),
     counted AS (SELECT lower(spelling) AS alike, spelling, count(*) AS n
                 FROM named WHERE spelling IS NOT NULL GROUP BY ALL),
     common AS (SELECT alike, spelling FROM counted
                QUALIFY row_number() OVER (PARTITION BY alike ORDER BY n DESC, spelling) = 1),
     kept AS (SELECT * FROM named WHERE shop_id IS NOT NULL
              QUALIFY row_number() OVER (
                  PARTITION BY shop_id
                  ORDER BY comment_cnt DESC NULLS LAST, score DESC NULLS LAST, location_id DESC NULLS LAST,
                           per_pay DESC NULLS LAST, shop_level DESC NULLS LAST, category1 DESC NULLS LAST,
                           category2 DESC NULLS LAST, category3 DESC NULLS LAST, city_name DESC NULLS LAST) = 1)
SELECT k.shop_id, c.spelling AS city_name, k.location_id, k.per_pay, k.score, k.comment_cnt, k.shop_level,
       k.category1, k.category2, k.category3
FROM kept k LEFT JOIN common c ON c.alike = lower(k.spelling)
