WITH m AS (SELECT * FROM {{movers}} x),
g AS (
  SELECT "date", 'gainer' AS direction,
    CAST(row_number() OVER (PARTITION BY "date" ORDER BY pct_change DESC, company ASC) AS INTEGER) AS "rank",
    company, pct_change FROM m),
l AS (
  SELECT "date", 'loser' AS direction,
    CAST(row_number() OVER (PARTITION BY "date" ORDER BY pct_change ASC, company ASC) AS INTEGER) AS "rank",
    company, pct_change FROM m)
SELECT * FROM g WHERE "rank" <= 10
UNION ALL
SELECT * FROM l WHERE "rank" <= 10
