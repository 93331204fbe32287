WITH s AS (
  SELECT 'ticks' AS source, ticker FROM ticks
  UNION ALL SELECT 'minute_bars', ticker FROM minute_bars
  UNION ALL SELECT 'equity_bars', company FROM equity_bars_raw)
SELECT source, ticker, count(*) AS "rows" FROM s
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM instruments WHERE ticker IS NOT NULL)
GROUP BY source, ticker
