WITH v AS (SELECT ticker AS value FROM ticks UNION SELECT ticker FROM minute_bars UNION SELECT company FROM equity_bars_raw),
d AS (
  SELECT value, instrument_id, ticker,
    levenshtein(translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS distance
  FROM v CROSS JOIN instruments
  WHERE value IS NOT NULL AND value NOT IN (SELECT ticker FROM instruments))
SELECT value, instrument_id, ticker, CAST(distance AS INTEGER) AS distance FROM d
WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY value)
