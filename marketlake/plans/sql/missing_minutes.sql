WITH sm AS (
  SELECT m, row_number() OVER (ORDER BY m) - 1 AS idx
  FROM (SELECT unnest(range(555, 690)) AS m UNION ALL SELECT unnest(range(780, 885)) AS m)),
b AS (SELECT DISTINCT ticker, CAST("time" AS DATE) AS trade_date, hour("time") * 60 + minute("time") AS m FROM minute_bars),
days AS (SELECT DISTINCT ticker, trade_date FROM b),
present AS (SELECT b.ticker, b.trade_date, sm.m FROM b JOIN sm USING (m)),
firstgap AS (
  SELECT d.ticker, d.trade_date, min(sm.idx) AS gap
  FROM days d CROSS JOIN sm
  LEFT JOIN present p ON p.ticker = d.ticker AND p.trade_date = d.trade_date AND p.m = sm.m
  WHERE p.m IS NULL GROUP BY d.ticker, d.trade_date)
SELECT d.ticker, d.trade_date,
  (SELECT count(*) FROM present p WHERE p.ticker = d.ticker AND p.trade_date = d.trade_date) AS present,
  240 - (SELECT count(*) FROM present p WHERE p.ticker = d.ticker AND p.trade_date = d.trade_date) AS missing,
  (SELECT count(*) FROM b WHERE b.ticker = d.ticker AND b.trade_date = d.trade_date AND b.m NOT IN (SELECT m FROM sm)) AS outside,
  (SELECT lpad(CAST(s.m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(s.m % 60 AS VARCHAR), 2, '0')
   FROM sm s WHERE s.idx = f.gap) AS first_missing
FROM days d LEFT JOIN firstgap f USING (ticker, trade_date)
