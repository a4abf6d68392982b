-- Every forecast looks up the same weekday of the eight weeks up to its origin.
WITH pay AS (
    SELECT shop_id, CAST(timestamp AS DATE) AS date, count(*) AS n FROM user_pay
    WHERE shop_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY shop_id, CAST(timestamp AS DATE)
),
origins AS (
    SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30', DATE '2024-05-31']) AS origin
),
shops AS (
    SELECT origin, shop_id, min(date) AS first, sum(n) / (origin - min(date) + 1) AS level
    FROM origins JOIN pay ON date BETWEEN origin - 55 AND origin
    GROUP BY origin, shop_id
    HAVING max(date) > origin - 14
),
steps AS (
    SELECT *, CAST(k AS INTEGER) AS horizon, origin + CAST(k AS INTEGER) AS date,
        origin + CAST(CASE WHEN k <= 7 THEN k - 7 ELSE k - 14 END AS INTEGER) AS weekday
    FROM shops CROSS JOIN range(1, 15) AS steps(k)
),
weeks AS (
    SELECT origin, s.shop_id, horizon, avg(coalesce(n, 0)) AS predicted
    FROM steps s CROSS JOIN range(0, 8) AS weeks(i)
    LEFT JOIN pay p ON p.shop_id = s.shop_id AND p.date = weekday - CAST(7 * i AS INTEGER)
    WHERE weekday - CAST(7 * i AS INTEGER) >= greatest(first, origin - 55)
    GROUP BY origin, s.shop_id, horizon
)
SELECT s.origin, s.shop_id, s.date, s.horizon, coalesce(a.n, 0) AS actual, coalesce(l.n, 0) AS last_week,
    coalesce(w.predicted, s.level) AS predicted
FROM steps s
LEFT JOIN weeks w USING (origin, shop_id, horizon)
LEFT JOIN pay a ON a.shop_id = s.shop_id AND a.date = s.date
LEFT JOIN pay l ON l.shop_id = s.shop_id AND l.date = s.weekday
