WITH c AS (
  SELECT company, "date", "close"
  FROM {{typed_bars}} t
  WHERE company IS NOT NULL AND "date" IS NOT NULL AND "close" > 0
  QUALIFY row_number() OVER (PARTITION BY company, "date" ORDER BY "close" DESC) = 1),
p AS (
  SELECT company, "close", max("close") OVER (PARTITION BY company ORDER BY "date"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM c)
SELECT company, count(*) AS bars, max((peak - "close") / peak) AS max_drawdown
FROM p GROUP BY company
