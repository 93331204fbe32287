WITH b AS (SELECT ticker, "time" AS minute, volume AS bar_volume FROM {{current_bars}} c),
t AS (
  SELECT ticker, CAST(trade_date AS TIMESTAMP) + to_minutes(CAST(substr("time", 1, 2) AS INTEGER) * 60 + CAST(substr("time", 4, 2) AS INTEGER)) AS minute,
    CAST(sum(volume) AS BIGINT) AS tick_volume
  FROM {{unique_ticks}} u GROUP BY 1, 2)
SELECT coalesce(b.ticker, t.ticker) AS ticker, coalesce(b.minute, t.minute) AS minute, b.bar_volume, t.tick_volume,
  CASE WHEN t.ticker IS NULL THEN 'bar_only' WHEN b.ticker IS NULL THEN 'tick_only'
       WHEN b.bar_volume = t.tick_volume THEN 'match' ELSE 'mismatch' END AS status
FROM b FULL OUTER JOIN t ON b.ticker = t.ticker AND b.minute = t.minute
