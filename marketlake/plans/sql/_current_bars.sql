-- Per (ticker, time) the fetched minute bar with the latest fetched_at.
SELECT ticker, "time", "open", high, low, "close", volume, fetched_at
FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY ticker, "time" ORDER BY fetched_at DESC, "open" DESC NULLS LAST, high DESC, low DESC, "close" DESC, volume DESC NULLS LAST) = 1
