-- Per log and event day: rows, late rows and largest delay.
WITH e AS (
  SELECT 'pay' AS source, "timestamp", received_at FROM user_pay WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'view', "timestamp", received_at FROM user_view WHERE "timestamp" IS NOT NULL
), d AS (
  SELECT source, CAST("timestamp" AS DATE) AS date,
         epoch_us(received_at) - epoch_us("timestamp") AS delay FROM e
)
SELECT source, date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay > 172800000000) AS late_2d,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2
