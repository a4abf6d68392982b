-- Shops in the logs without a directory row, with row counts.
WITH e AS (
  SELECT shop_id, 1 AS is_pay FROM user_pay WHERE shop_id IS NOT NULL
  UNION ALL
  SELECT shop_id, 0 FROM user_view WHERE shop_id IS NOT NULL
)
SELECT shop_id, CAST(sum(is_pay) AS BIGINT) AS pay_rows, CAST(sum(1 - is_pay) AS BIGINT) AS view_rows
FROM e WHERE shop_id NOT IN (SELECT shop_id FROM shop_info WHERE shop_id IS NOT NULL)
GROUP BY shop_id
