-- Payments per shop and calendar day, NULL groups included.
SELECT shop_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, dayname(d) AS "DoW", strftime(d, '%Y-%m-%d') AS date, n AS nevents
FROM (SELECT shop_id, CAST("timestamp" AS DATE) AS d, count(*) AS n FROM user_pay GROUP BY 1, 2)
