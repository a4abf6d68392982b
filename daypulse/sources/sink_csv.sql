-- Daily payment counts saved as CSV and read back: shop, day, rows.
SELECT shop_id, CAST("timestamp" AS DATE) AS date, count(*) AS nevents FROM user_pay GROUP BY 1, 2
