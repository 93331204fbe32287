WITH t AS (SELECT * FROM {{typed_bars}} x WHERE company IS NOT NULL AND "date" IS NOT NULL),
g AS (
  SELECT company, "date", count(*) AS copies,
         count(DISTINCT ("open", high, low, "close", adj_close, volume)) AS versions
  FROM t GROUP BY company, "date"),
best AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY company, "date"
    ORDER BY "close" DESC NULLS LAST, "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1)
SELECT b.company, b."date", b."open", b.high, b.low, b."close", b.adj_close, b.volume, g.copies,
       g.versions > 1 AS conflict
FROM best b JOIN g USING (company, "date")
