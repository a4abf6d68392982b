-- Daily counts of rows received at most 48 hours after their event time.
WITH e AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, 1 AS is_pay
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND epoch_us(received_at) - epoch_us("timestamp") <= 172800000000
  UNION ALL
  SELECT shop_id, CAST("timestamp" AS DATE), 0
  FROM user_view
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND epoch_us(received_at) - epoch_us("timestamp") <= 172800000000
)
SELECT shop_id, d AS date,
       CAST(sum(is_pay) FILTER (WHERE is_pay = 1) AS BIGINT) AS pay_events,
       CAST(sum(1 - is_pay) FILTER (WHERE is_pay = 0) AS BIGINT) AS view_events
FROM e GROUP BY shop_id, d
