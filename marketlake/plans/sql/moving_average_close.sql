SELECT company, "date", "close",
  CASE WHEN count(*) OVER w5 = 5 THEN avg("close") OVER w5 END AS sma_5,
  CASE WHEN count(*) OVER w20 = 20 THEN avg("close") OVER w20 END AS sma_20
FROM {{clean_close}} c
WINDOW w5 AS (PARTITION BY company ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY company ORDER BY "date" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
