WITH t AS (
  SELECT *, CAST(trade_date AS TIMESTAMP) + to_minutes(CAST(substr("time", 1, 2) AS INTEGER) * 60 + CAST(substr("time", 4, 2) AS INTEGER)) AS minute
  FROM {{unique_ticks}} u)
SELECT ticker, minute,
  arg_min(averagePrice, ("time", seq)) FILTER (WHERE averagePrice IS NOT NULL) AS "open",
  max(averagePrice) AS high, min(averagePrice) AS low,
  arg_max(averagePrice, ("time", seq)) FILTER (WHERE averagePrice IS NOT NULL) AS "close",
  CAST(sum(volume) AS BIGINT) AS volume
FROM t GROUP BY ticker, minute
