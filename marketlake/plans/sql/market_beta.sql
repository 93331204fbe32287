WITH r AS (
  SELECT company, "date", "close" / lag("close") OVER (PARTITION BY company ORDER BY "date") - 1 AS ret FROM {{positive_close}} c),
m AS (SELECT "date", avg(ret) AS market FROM r WHERE ret IS NOT NULL GROUP BY "date")
SELECT company, count(*) AS days,
  CASE WHEN max(market) - min(market) > 1e-9 THEN regr_slope(ret, market) END AS beta,
  CASE WHEN max(market) - min(market) > 1e-9 AND max(ret) - min(ret) > 1e-9 THEN corr(ret, market) ^ 2 END AS r_squared
FROM r JOIN m USING ("date") WHERE ret IS NOT NULL GROUP BY company HAVING count(*) >= 10
