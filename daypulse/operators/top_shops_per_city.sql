-- Three shops with the most payments per normalised city.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
c AS (SELECT DISTINCT shop_id, lower(trim(nfc_normalize(city_name))) AS city FROM shop_info),
t AS (SELECT shop_id, CAST(sum(n) AS BIGINT) AS total FROM p GROUP BY shop_id),
ranked AS (SELECT c.city, t.shop_id, t.total,
                  CAST(row_number() OVER (PARTITION BY c.city ORDER BY t.total DESC, t.shop_id) AS INTEGER) AS rank
           FROM t JOIN c USING (shop_id))
SELECT city, rank, shop_id, total AS pay_events FROM ranked WHERE rank <= 3
