-- Row counts of the three job inputs.
SELECT 'user_pay' AS "table", count(*) AS row_count FROM user_pay
UNION ALL SELECT 'user_view', count(*) FROM user_view
UNION ALL SELECT 'shop_info', count(*) FROM shop_info
