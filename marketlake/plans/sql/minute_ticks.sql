WITH t AS (
  SELECT *, CAST(substr("time", 1, 2) AS BIGINT) * 60 + CAST(substr("time", 4, 2) AS BIGINT) - 555 AS total_minutes
  FROM {{unique_ticks}} u)
SELECT ticker, trade_date, total_minutes, "time", seq, "orderType", "investorType", volume, averagePrice,
  "orderCount", "prevPriceChange"
FROM t
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, total_minutes ORDER BY "time" DESC, seq DESC) = 1
