-- Zero-fill lags in long form, 28 rows per eligible shop-day.
WITH lagged AS (
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
v AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_view
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
),
span AS (
  SELECT shop_id, min(d) AS first_d, max(d) AS last_d FROM p GROUP BY shop_id
),
base AS (
  SELECT b.shop_id, b.d, b.n FROM p b JOIN span s ON s.shop_id = b.shop_id
  WHERE s.last_d - s.first_d > 120 AND b.d - s.first_d > 90
),
probes AS (
  SELECT shop_id, d, CAST(unnest(range(1, 15)) AS INTEGER) AS k FROM base
),
hist AS (
  SELECT o.shop_id, o.d, o.k, x.n AS pay_n, y.n AS view_n
  FROM probes o
  LEFT JOIN p x ON x.shop_id = o.shop_id AND x.d = o.d - o.k
  LEFT JOIN v y ON y.shop_id = o.shop_id AND y.d = o.d - o.k
),
wide AS (
  SELECT shop_id, d,
    max(pay_n) FILTER (WHERE k = 1) AS pay_1,
    max(pay_n) FILTER (WHERE k = 2) AS pay_2,
    max(pay_n) FILTER (WHERE k = 3) AS pay_3,
    max(pay_n) FILTER (WHERE k = 4) AS pay_4,
    max(pay_n) FILTER (WHERE k = 5) AS pay_5,
    max(pay_n) FILTER (WHERE k = 6) AS pay_6,
    max(pay_n) FILTER (WHERE k = 7) AS pay_7,
    max(pay_n) FILTER (WHERE k = 8) AS pay_8,
    max(pay_n) FILTER (WHERE k = 9) AS pay_9,
    max(pay_n) FILTER (WHERE k = 10) AS pay_10,
    max(pay_n) FILTER (WHERE k = 11) AS pay_11,
    max(pay_n) FILTER (WHERE k = 12) AS pay_12,
    max(pay_n) FILTER (WHERE k = 13) AS pay_13,
    max(pay_n) FILTER (WHERE k = 14) AS pay_14,
    max(view_n) FILTER (WHERE k = 1) AS view_1,
    max(view_n) FILTER (WHERE k = 2) AS view_2,
    max(view_n) FILTER (WHERE k = 3) AS view_3,
    max(view_n) FILTER (WHERE k = 4) AS view_4,
    max(view_n) FILTER (WHERE k = 5) AS view_5,
    max(view_n) FILTER (WHERE k = 6) AS view_6,
    max(view_n) FILTER (WHERE k = 7) AS view_7,
    max(view_n) FILTER (WHERE k = 8) AS view_8,
    max(view_n) FILTER (WHERE k = 9) AS view_9,
    max(view_n) FILTER (WHERE k = 10) AS view_10,
    max(view_n) FILTER (WHERE k = 11) AS view_11,
    max(view_n) FILTER (WHERE k = 12) AS view_12,
    max(view_n) FILTER (WHERE k = 13) AS view_13,
    max(view_n) FILTER (WHERE k = 14) AS view_14,
    count(pay_n) AS pay_present,
    count(view_n) AS view_present
  FROM hist GROUP BY shop_id, d
)
SELECT
  b.shop_id, b.d AS date,
  CAST(COALESCE(w.pay_1, 0) AS BIGINT) AS pay_events_1,
  CAST(COALESCE(w.pay_2, 0) AS BIGINT) AS pay_events_2,
  CAST(COALESCE(w.pay_3, 0) AS BIGINT) AS pay_events_3,
  CAST(COALESCE(w.pay_4, 0) AS BIGINT) AS pay_events_4,
  CAST(COALESCE(w.pay_5, 0) AS BIGINT) AS pay_events_5,
  CAST(COALESCE(w.pay_6, 0) AS BIGINT) AS pay_events_6,
  CAST(COALESCE(w.pay_7, 0) AS BIGINT) AS pay_events_7,
  CAST(COALESCE(w.pay_8, 0) AS BIGINT) AS pay_events_8,
  CAST(COALESCE(w.pay_9, 0) AS BIGINT) AS pay_events_9,
  CAST(COALESCE(w.pay_10, 0) AS BIGINT) AS pay_events_10,
  CAST(COALESCE(w.pay_11, 0) AS BIGINT) AS pay_events_11,
  CAST(COALESCE(w.pay_12, 0) AS BIGINT) AS pay_events_12,
  CAST(COALESCE(w.pay_13, 0) AS BIGINT) AS pay_events_13,
  CAST(COALESCE(w.pay_14, 0) AS BIGINT) AS pay_events_14,
  CAST(COALESCE(w.view_1, 0) AS BIGINT) AS view_events_1,
  CAST(COALESCE(w.view_2, 0) AS BIGINT) AS view_events_2,
  CAST(COALESCE(w.view_3, 0) AS BIGINT) AS view_events_3,
  CAST(COALESCE(w.view_4, 0) AS BIGINT) AS view_events_4,
  CAST(COALESCE(w.view_5, 0) AS BIGINT) AS view_events_5,
  CAST(COALESCE(w.view_6, 0) AS BIGINT) AS view_events_6,
  CAST(COALESCE(w.view_7, 0) AS BIGINT) AS view_events_7,
  CAST(COALESCE(w.view_8, 0) AS BIGINT) AS view_events_8,
  CAST(COALESCE(w.view_9, 0) AS BIGINT) AS view_events_9,
  CAST(COALESCE(w.view_10, 0) AS BIGINT) AS view_events_10,
  CAST(COALESCE(w.view_11, 0) AS BIGINT) AS view_events_11,
  CAST(COALESCE(w.view_12, 0) AS BIGINT) AS view_events_12,
  CAST(COALESCE(w.view_13, 0) AS BIGINT) AS view_events_13,
  CAST(COALESCE(w.view_14, 0) AS BIGINT) AS view_events_14
FROM base b
JOIN wide w ON w.shop_id = b.shop_id AND w.d = b.d
)
SELECT shop_id, date, 'pay' AS series, 1 AS k, pay_events_1 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 2 AS k, pay_events_2 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 3 AS k, pay_events_3 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 4 AS k, pay_events_4 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 5 AS k, pay_events_5 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 6 AS k, pay_events_6 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 7 AS k, pay_events_7 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 8 AS k, pay_events_8 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 9 AS k, pay_events_9 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 10 AS k, pay_events_10 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 11 AS k, pay_events_11 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 12 AS k, pay_events_12 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 13 AS k, pay_events_13 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'pay' AS series, 14 AS k, pay_events_14 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 1 AS k, view_events_1 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 2 AS k, view_events_2 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 3 AS k, view_events_3 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 4 AS k, view_events_4 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 5 AS k, view_events_5 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 6 AS k, view_events_6 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 7 AS k, view_events_7 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 8 AS k, view_events_8 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 9 AS k, view_events_9 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 10 AS k, view_events_10 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 11 AS k, view_events_11 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 12 AS k, view_events_12 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 13 AS k, view_events_13 AS value FROM lagged
UNION ALL
SELECT shop_id, date, 'view' AS series, 14 AS k, view_events_14 AS value FROM lagged
