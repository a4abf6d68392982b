-- Per request: 14 previous days of payments and views, NULL when absent.
WITH p AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
), v AS (
  SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM user_view
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY shop_id, CAST("timestamp" AS DATE)
)
SELECT q.request_id, q.shop_id, q.day,
  p1.n AS pay_events_1,
  p2.n AS pay_events_2,
  p3.n AS pay_events_3,
  p4.n AS pay_events_4,
  p5.n AS pay_events_5,
  p6.n AS pay_events_6,
  p7.n AS pay_events_7,
  p8.n AS pay_events_8,
  p9.n AS pay_events_9,
  p10.n AS pay_events_10,
  p11.n AS pay_events_11,
  p12.n AS pay_events_12,
  p13.n AS pay_events_13,
  p14.n AS pay_events_14,
  v1.n AS view_events_1,
  v2.n AS view_events_2,
  v3.n AS view_events_3,
  v4.n AS view_events_4,
  v5.n AS view_events_5,
  v6.n AS view_events_6,
  v7.n AS view_events_7,
  v8.n AS view_events_8,
  v9.n AS view_events_9,
  v10.n AS view_events_10,
  v11.n AS view_events_11,
  v12.n AS view_events_12,
  v13.n AS view_events_13,
  v14.n AS view_events_14,
  (p1.n IS NOT NULL AND p2.n IS NOT NULL AND p3.n IS NOT NULL AND p4.n IS NOT NULL AND p5.n IS NOT NULL AND p6.n IS NOT NULL AND p7.n IS NOT NULL AND p8.n IS NOT NULL AND p9.n IS NOT NULL AND p10.n IS NOT NULL AND p11.n IS NOT NULL AND p12.n IS NOT NULL AND p13.n IS NOT NULL AND p14.n IS NOT NULL AND v1.n IS NOT NULL AND v2.n IS NOT NULL AND v3.n IS NOT NULL AND v4.n IS NOT NULL AND v5.n IS NOT NULL AND v6.n IS NOT NULL AND v7.n IS NOT NULL AND v8.n IS NOT NULL AND v9.n IS NOT NULL AND v10.n IS NOT NULL AND v11.n IS NOT NULL AND v12.n IS NOT NULL AND v13.n IS NOT NULL AND v14.n IS NOT NULL) AS complete
FROM feature_requests q
LEFT JOIN p p1 ON p1.shop_id = q.shop_id AND p1.d = q.day - 1
LEFT JOIN p p2 ON p2.shop_id = q.shop_id AND p2.d = q.day - 2
LEFT JOIN p p3 ON p3.shop_id = q.shop_id AND p3.d = q.day - 3
LEFT JOIN p p4 ON p4.shop_id = q.shop_id AND p4.d = q.day - 4
LEFT JOIN p p5 ON p5.shop_id = q.shop_id AND p5.d = q.day - 5
LEFT JOIN p p6 ON p6.shop_id = q.shop_id AND p6.d = q.day - 6
LEFT JOIN p p7 ON p7.shop_id = q.shop_id AND p7.d = q.day - 7
LEFT JOIN p p8 ON p8.shop_id = q.shop_id AND p8.d = q.day - 8
LEFT JOIN p p9 ON p9.shop_id = q.shop_id AND p9.d = q.day - 9
LEFT JOIN p p10 ON p10.shop_id = q.shop_id AND p10.d = q.day - 10
LEFT JOIN p p11 ON p11.shop_id = q.shop_id AND p11.d = q.day - 11
LEFT JOIN p p12 ON p12.shop_id = q.shop_id AND p12.d = q.day - 12
LEFT JOIN p p13 ON p13.shop_id = q.shop_id AND p13.d = q.day - 13
LEFT JOIN p p14 ON p14.shop_id = q.shop_id AND p14.d = q.day - 14
LEFT JOIN v v1 ON v1.shop_id = q.shop_id AND v1.d = q.day - 1
LEFT JOIN v v2 ON v2.shop_id = q.shop_id AND v2.d = q.day - 2
LEFT JOIN v v3 ON v3.shop_id = q.shop_id AND v3.d = q.day - 3
LEFT JOIN v v4 ON v4.shop_id = q.shop_id AND v4.d = q.day - 4
LEFT JOIN v v5 ON v5.shop_id = q.shop_id AND v5.d = q.day - 5
LEFT JOIN v v6 ON v6.shop_id = q.shop_id AND v6.d = q.day - 6
LEFT JOIN v v7 ON v7.shop_id = q.shop_id AND v7.d = q.day - 7
LEFT JOIN v v8 ON v8.shop_id = q.shop_id AND v8.d = q.day - 8
LEFT JOIN v v9 ON v9.shop_id = q.shop_id AND v9.d = q.day - 9
LEFT JOIN v v10 ON v10.shop_id = q.shop_id AND v10.d = q.day - 10
LEFT JOIN v v11 ON v11.shop_id = q.shop_id AND v11.d = q.day - 11
LEFT JOIN v v12 ON v12.shop_id = q.shop_id AND v12.d = q.day - 12
LEFT JOIN v v13 ON v13.shop_id = q.shop_id AND v13.d = q.day - 13
LEFT JOIN v v14 ON v14.shop_id = q.shop_id AND v14.d = q.day - 14
