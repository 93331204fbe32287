WITH e AS (
  SELECT seq, ticker, received_at,
    make_timestamptz(year(trade_date), month(trade_date), day(trade_date),
      CAST(substr("time", 1, 2) AS INTEGER), CAST(substr("time", 4, 2) AS INTEGER),
      CAST(substr("time", 7, 2) AS DOUBLE), 'UTC') - INTERVAL 7 HOUR AS event_time
  FROM {{unique_ticks}} t)
SELECT seq, ticker, event_time, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM e WHERE epoch_us(received_at) - epoch_us(event_time) > 600000000
