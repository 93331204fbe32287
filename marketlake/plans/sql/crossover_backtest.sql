WITH bars AS (
  SELECT company, "date", max(adj_close) AS price FROM {{typed_bars}} t
  WHERE company IS NOT NULL AND "date" IS NOT NULL AND adj_close > 0 GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY company) AS bars,
    avg(price) OVER (w ROWS 4 PRECEDING) - avg(price) OVER (w ROWS 19 PRECEDING) AS lead
  FROM bars WINDOW w AS (PARTITION BY company ORDER BY "date")),
-- The signal stays on from bar "first" to bar "last".
runs AS (
  SELECT company, min(n) AS "first", max(n) AS "last"
  FROM (SELECT *, n - row_number() OVER (PARTITION BY company ORDER BY n) AS run FROM numbered WHERE n >= 20 AND lead > 1e-9) s
  GROUP BY company, run)
SELECT r.company, b."date" AS entry_date, b.price AS entry_price, s."date" AS exit_date, coalesce(s.price, e.price) AS exit_price,
  coalesce(s.price, e.price) / b.price - 1 AS trade_return
FROM runs r
JOIN numbered b ON b.company = r.company AND b.n = r."first" + 1
JOIN numbered e ON e.company = r.company AND e.n = e.bars
LEFT JOIN numbered s ON s.company = r.company AND s.n = r."last" + 2
