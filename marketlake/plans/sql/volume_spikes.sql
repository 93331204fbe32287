WITH c AS (
  SELECT company, "date", volume
  FROM {{typed_bars}} t
  WHERE company IS NOT NULL AND "date" IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, "date" ORDER BY volume DESC) = 1),
a AS (
  SELECT company, "date", volume,
    CASE WHEN count(volume) OVER w >= 5 THEN avg(volume) OVER w END AS avg_volume
  FROM c
  WINDOW w AS (PARTITION BY company ORDER BY "date" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT company, "date", volume, avg_volume, volume / avg_volume AS ratio
FROM a WHERE avg_volume > 0 AND volume >= 3 * avg_volume
