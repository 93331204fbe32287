WITH v AS (SELECT DISTINCT ticker, "time", "open", high, low, "close", volume, fetched_at FROM minute_bars)
SELECT ticker, "time", count(*) AS versions,
  arg_min_null("close", fetched_at) AS first_close, arg_max_null("close", fetched_at) AS last_close,
  arg_min_null(volume, fetched_at) AS first_volume, arg_max_null(volume, fetched_at) AS last_volume
FROM v GROUP BY ticker, "time" HAVING count(*) >= 2
