WITH i AS (
  SELECT translate(trim(ticker), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
    min(instrument_id) AS instrument_id, arg_min(ticker, instrument_id) AS ticker
  FROM instruments WHERE ticker IS NOT NULL AND instrument_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT t.seq, i.instrument_id, i.ticker, t.trade_date,
  (t.trade_date + CAST(t.time AS TIME) - INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AS traded_at,
  t.orderType, t.investorType, t.volume, t.averagePrice, t.received_at
FROM ticks t JOIN i ON translate(trim(t.ticker), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = i.plain
