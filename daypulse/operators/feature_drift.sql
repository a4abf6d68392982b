-- Shares of rows with at most each value, month by month and over the training rows.
WITH days AS (
    SELECT shop_id, date, count(*) FILTER (is_pay) AS pay, count(*) FILTER (NOT is_pay) AS views
    FROM (
        SELECT shop_id, CAST(timestamp AS DATE) AS date, TRUE AS is_pay FROM user_pay
        UNION ALL
        SELECT shop_id, CAST(timestamp AS DATE), FALSE FROM user_view
    )
    WHERE shop_id IS NOT NULL AND date IS NOT NULL
    GROUP BY shop_id, date
),
history AS (
    SELECT *,
        min(date) FILTER (pay > 0) OVER (PARTITION BY shop_id) AS first,
        max(date) FILTER (pay > 0) OVER (PARTITION BY shop_id) AS last,
        count(*) FILTER (pay > 0 AND views > 0) OVER (
            PARTITION BY shop_id ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS complete
    FROM days
),
strict AS (
    SELECT shop_id, date, pay FROM history JOIN shop_info USING (shop_id)
    WHERE pay > 0 AND last - first > 15 AND date - first > 15 AND complete = 14
),
lagged AS (
    SELECT year(s.date) AS year, month(s.date) AS month, s.date < DATE '2024-05-01' AS training, k, d.pay, d.views
    FROM strict s CROSS JOIN range(1, 15) AS lags(k) JOIN days d ON d.shop_id = s.shop_id AND d.date = s.date - CAST(k AS INTEGER)
),
entries AS (
    SELECT year, month, training, 'pay_events_' || k AS feature, pay AS value FROM lagged
    UNION ALL
    SELECT year, month, training, 'view_events_' || k, views FROM lagged
),
months AS (SELECT year, month, feature, count(*) AS rows, avg(value) AS mean FROM entries GROUP BY ALL),
train AS (SELECT feature, count(*) AS rows, avg(value) AS mean FROM entries WHERE training GROUP BY ALL),
steps AS (SELECT DISTINCT feature, value FROM entries),
counts AS (SELECT year, month, feature, value, count(*) AS n, count(*) FILTER (training) AS n_train FROM entries GROUP BY ALL),
shares AS (
    SELECT m.year, m.month, m.feature, s.value,
        sum(c.n) FILTER (c.year = m.year AND c.month = m.month) / any_value(m.rows) AS share,
        sum(c.n_train) / any_value(t.rows) AS train_share
    FROM months m JOIN steps s USING (feature) LEFT JOIN train t USING (feature)
    JOIN counts c ON c.feature = m.feature AND c.value <= s.value
    GROUP BY m.year, m.month, m.feature, s.value
)
SELECT m.year, m.month, m.feature, m.rows, m.mean, t.mean AS train_mean, max(abs(coalesce(share, 0) - train_share)) AS shift
FROM months m JOIN shares USING (year, month, feature) LEFT JOIN train t USING (feature)
GROUP BY ALL
