WITH v AS (
  SELECT seq, count(*) AS n FROM ticks
  GROUP BY seq, ticker, trade_date, "time", "orderType", "investorType", volume, averagePrice, "orderCount",
           "prevPriceChange", received_at)
SELECT seq, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions, count(*) = 1 AS identical
FROM v GROUP BY seq HAVING sum(n) > 1
