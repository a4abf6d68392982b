-- What each table of the nightly run holds.
WITH events AS (
    SELECT shop_id, timestamp, TRUE AS is_pay FROM user_pay
    UNION ALL
    SELECT shop_id, timestamp, FALSE FROM user_view
),
checked AS (
    SELECT *, coalesce(
        shop_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59', FALSE
    ) AS good
    FROM events
),
days AS (
    SELECT shop_id, CAST(timestamp AS DATE) AS date, count(*) FILTER (is_pay) AS pay, count(*) FILTER (NOT is_pay) AS views
    FROM checked WHERE good
    GROUP BY shop_id, CAST(timestamp AS DATE)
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
zero_fill AS (
    SELECT shop_id, pay FROM history WHERE pay > 0 AND last - first > 120 AND date - first > 90
)
SELECT 'quarantine' AS output, count(*) AS rows, count(DISTINCT shop_id) AS shops, count(*) FILTER (is_pay) AS pay_events
FROM checked WHERE NOT good
UNION ALL
SELECT 'daily_rollup', count(*), count(DISTINCT shop_id), CAST(coalesce(sum(pay), 0) AS BIGINT) FROM days
UNION ALL
SELECT 'features_strict', count(*), count(DISTINCT shop_id), CAST(coalesce(sum(pay), 0) AS BIGINT) FROM strict
UNION ALL
SELECT 'features_zero_fill', count(*), count(DISTINCT shop_id), CAST(coalesce(sum(pay), 0) AS BIGINT) FROM zero_fill
