WITH a AS (
  SELECT ticker, trade_date, "investorType", CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
  FROM {{unique_ticks}} t WHERE volume IS NOT NULL
  GROUP BY ticker, trade_date, "investorType")
SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY ticker, trade_date) <> 0
  THEN CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY ticker, trade_date) AS DOUBLE) END AS share
FROM a
