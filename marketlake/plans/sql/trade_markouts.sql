WITH t AS (
  SELECT DISTINCT seq, ticker, trade_date, time, orderType, investorType, averagePrice,
    epoch(CAST(time AS TIME)) AS instant
  FROM ticks WHERE averagePrice > 0 AND isfinite(averagePrice)),
m AS (
  SELECT *, arg_max(averagePrice, CAST(instant AS HUGEINT) * 1000000000000000000 + seq) OVER (
      PARTITION BY ticker, trade_date ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 300 FOLLOWING) AS later
  FROM t)
SELECT trade_date, investorType, orderType, count(*) AS trades, avg((later - averagePrice) / averagePrice * 100) AS avg_move
FROM m WHERE orderType IN ('Buy Up', 'Sell Down') GROUP BY ALL
