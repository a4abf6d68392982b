-- A visit begins where no event of the user lies in the half hour before.
WITH events AS (
    SELECT user_id, timestamp AS ts, shop_id, TRUE AS is_pay FROM user_pay WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    UNION ALL
    SELECT user_id, timestamp, shop_id, FALSE FROM user_view WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
moments AS (SELECT DISTINCT user_id, ts FROM events),
starts AS (
    SELECT m.user_id, m.ts AS started FROM moments m
    ASOF LEFT JOIN moments b ON b.user_id = m.user_id AND m.ts > b.ts
    WHERE b.ts IS NULL OR m.ts >= b.ts + INTERVAL 30 MINUTES
)
SELECT e.user_id, started, max(ts) AS ended, count(*) FILTER (NOT is_pay) AS views, count(*) FILTER (is_pay) AS payments,
    count(DISTINCT shop_id) AS shops
FROM events e ASOF JOIN starts s ON s.user_id = e.user_id AND e.ts >= s.started
GROUP BY e.user_id, started
