-- Raw equity bars typed, next to their raw text as raw_<column>.
SELECT
  CASE WHEN regexp_full_match("date", '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS "date",
  CASE WHEN regexp_full_match("open", '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim("open") AS DOUBLE) END AS "open",
  CASE WHEN regexp_full_match("high", '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim("high") AS DOUBLE) END AS "high",
  CASE WHEN regexp_full_match("low", '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim("low") AS DOUBLE) END AS "low",
  CASE WHEN regexp_full_match("close", '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim("close") AS DOUBLE) END AS "close",
  CASE WHEN regexp_full_match(adj_close, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(adj_close) AS DOUBLE) END AS adj_close,
  CASE WHEN regexp_full_match(volume, '\s*([+-]?\d+)(\.\d*)?\s*')
       THEN TRY_CAST(regexp_extract(volume, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS volume,
  company,
  "date" AS raw_date, "open" AS raw_open, high AS raw_high, low AS raw_low, "close" AS raw_close,
  adj_close AS raw_adj_close, volume AS raw_volume
FROM equity_bars_raw
