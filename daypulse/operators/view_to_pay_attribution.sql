-- Each payment joined with the latest view of the same shop and user up to its instant.
WITH paid AS (
    SELECT shop_id, user_id, timestamp AS paid_at FROM user_pay
    WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
viewed AS (
    SELECT DISTINCT shop_id, user_id, timestamp AS viewed_at FROM user_view
    WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
waits AS (
    SELECT p.shop_id, CAST(paid_at AS DATE) AS date,
        CASE WHEN paid_at <= viewed_at + INTERVAL 7 DAYS THEN date_diff('microsecond', viewed_at, paid_at) END AS wait
    FROM paid p ASOF LEFT JOIN viewed v
        ON p.shop_id = v.shop_id AND p.user_id = v.user_id AND p.paid_at >= v.viewed_at
)
SELECT shop_id, date, count(*) AS payments, count(wait) AS after_view, avg(wait) / 1000000 AS mean_wait_s
FROM waits
GROUP BY shop_id, date
