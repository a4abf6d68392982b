-- Per shop and weekday: active days, total and mean payments.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT shop_id, dayname(d) AS "DoW", count(*) AS active_days, CAST(sum(n) AS BIGINT) AS pay_total,
       CAST(sum(n) AS DOUBLE) / count(*) AS pay_mean
FROM p GROUP BY shop_id, dayname(d)
