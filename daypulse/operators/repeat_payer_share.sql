-- Per shop and month: paying users, those paying on two or more days, and their share.
WITH u AS (
  SELECT shop_id, CAST(year(CAST("timestamp" AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST("timestamp" AS DATE)) AS INTEGER) AS month, user_id,
         count(DISTINCT CAST("timestamp" AS DATE)) AS days
  FROM user_pay
  WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT shop_id, year, month, count(*) AS payers, count(*) FILTER (WHERE days >= 2) AS repeat_payers,
       CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM u GROUP BY shop_id, year, month
