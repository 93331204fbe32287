WITH r AS (
  SELECT company, "date",
    CASE WHEN "close" > 0 AND lag("close") OVER (PARTITION BY company ORDER BY "date") > 0
         THEN ln("close" / lag("close") OVER (PARTITION BY company ORDER BY "date")) END AS log_return
  FROM {{clean_close}} c)
SELECT company, "date", log_return,
  CASE WHEN count(log_return) OVER w >= 2 THEN stddev_samp(log_return) OVER w END AS volatility_20
FROM r
WINDOW w AS (PARTITION BY company ORDER BY "date" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
