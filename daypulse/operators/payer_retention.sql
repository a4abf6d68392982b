-- Users at risk and stopped are counted anew for every cohort and month.
WITH users AS (
    SELECT user_id, date_trunc('month', min(timestamp)) AS cohort, max(timestamp) AS last
    FROM user_pay
    WHERE user_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
    GROUP BY user_id
),
spans AS (
    SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, last) AS m, last < TIMESTAMP '2024-04-01' AS has_stopped FROM users
),
months AS (SELECT cohort, CAST(unnest(range(0, max(m) + 1)) AS INTEGER) AS months FROM spans GROUP BY cohort),
counts AS (
    SELECT months.cohort, months, count(*) FILTER (m >= months) AS at_risk, count(*) FILTER (m = months AND has_stopped) AS stopped
    FROM months JOIN spans USING (cohort)
    GROUP BY months.cohort, months
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY cohort ORDER BY months) AS retained FROM counts
