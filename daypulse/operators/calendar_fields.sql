-- Every payment event with calendar fields of its day.
SELECT shop_id, user_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, dayname(d) AS "DoW", strftime(d, '%Y-%m-%d') AS date
FROM (SELECT shop_id, user_id, CAST("timestamp" AS DATE) AS d FROM user_pay)
