-- Per shop: span, active and missing days, longest gap and streak.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
o AS (SELECT shop_id, d, d - lag(d) OVER (PARTITION BY shop_id ORDER BY d) - 1 AS gap,
             d - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY d) AS INTEGER) AS island FROM p),
runs AS (SELECT shop_id, island, count(*) AS len FROM o GROUP BY 1, 2)
SELECT o.shop_id, min(d) AS first_date, max(d) AS last_date, count(*) AS active_days,
       CAST(max(d) - min(d) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(COALESCE(max(gap), 0) AS INTEGER) AS longest_gap,
       CAST((SELECT max(len) FROM runs WHERE runs.shop_id = o.shop_id) AS INTEGER) AS longest_streak
FROM o GROUP BY o.shop_id
