WITH s AS (
  SELECT *, CASE WHEN "time" >= '13:00:00' THEN 'afternoon' WHEN "time" >= '11:30:00' THEN 'break'
                 WHEN "time" >= '09:15:00' THEN 'morning' ELSE 'auction' END AS "session"
  FROM {{unique_ticks}} t)
SELECT ticker, trade_date, "session", max(averagePrice) AS high, min(averagePrice) AS low,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM s GROUP BY ticker, trade_date, "session"
