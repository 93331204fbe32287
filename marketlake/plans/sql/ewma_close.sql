WITH RECURSIVE c AS (
  SELECT company, "date", "close", row_number() OVER (PARTITION BY company ORDER BY "date") AS rn FROM {{clean_close}} x),
e AS (
  SELECT company, "date", "close", rn, "close" AS ewma FROM c WHERE rn = 1
  UNION ALL
  SELECT c.company, c."date", c."close", c.rn, 0.1 * c."close" + (1 - 0.1) * e.ewma
  FROM c JOIN e ON c.company = e.company AND c.rn = e.rn + 1)
SELECT company, "date", "close", ewma FROM e
