-- Each request joined with the log rows of its shop from 14 days before the day on.
WITH logs AS (
    SELECT shop_id, CAST(timestamp AS DATE) AS date, received_at, TRUE AS is_pay FROM user_pay
    UNION ALL
    SELECT shop_id, CAST(timestamp AS DATE), received_at, FALSE FROM user_view
),
known AS (
    SELECT request_id, day - date AS k,
        nullif(count(*) FILTER (is_pay), 0) AS pay,
        nullif(count(*) FILTER (NOT is_pay), 0) AS view
    FROM feature_requests JOIN logs USING (shop_id)
    WHERE date BETWEEN day - 14 AND day AND (date = day OR received_at <= requested_at)
    GROUP BY request_id, day - date
)
SELECT request_id, shop_id, day, requested_at,
    max(pay) FILTER (k = 0) AS pay_events,
    max(pay) FILTER (k = 1) AS pay_events_1,
    max(pay) FILTER (k = 2) AS pay_events_2,
    max(pay) FILTER (k = 3) AS pay_events_3,
    max(pay) FILTER (k = 4) AS pay_events_4,
    max(pay) FILTER (k = 5) AS pay_events_5,
    max(pay) FILTER (k = 6) AS pay_events_6,
    max(pay) FILTER (k = 7) AS pay_events_7,
    max(pay) FILTER (k = 8) AS pay_events_8,
    max(pay) FILTER (k = 9) AS pay_events_9,
    max(pay) FILTER (k = 10) AS pay_events_10,
    max(pay) FILTER (k = 11) AS pay_events_11,
    max(pay) FILTER (k = 12) AS pay_events_12,
    max(pay) FILTER (k = 13) AS pay_events_13,
    max(pay) FILTER (k = 14) AS pay_events_14,
    max(view) FILTER (k = 1) AS view_events_1,
    max(view) FILTER (k = 2) AS view_events_2,
    max(view) FILTER (k = 3) AS view_events_3,
    max(view) FILTER (k = 4) AS view_events_4,
    max(view) FILTER (k = 5) AS view_events_5,
    max(view) FILTER (k = 6) AS view_events_6,
    max(view) FILTER (k = 7) AS view_events_7,
    max(view) FILTER (k = 8) AS view_events_8,
    max(view) FILTER (k = 9) AS view_events_9,
    max(view) FILTER (k = 10) AS view_events_10,
    max(view) FILTER (k = 11) AS view_events_11,
    max(view) FILTER (k = 12) AS view_events_12,
    max(view) FILTER (k = 13) AS view_events_13,
    max(view) FILTER (k = 14) AS view_events_14
FROM feature_requests LEFT JOIN known USING (request_id)
GROUP BY request_id, shop_id, day, requested_at
