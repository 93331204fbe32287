-- Raw equity bars typed: strict yyyy-MM-dd dates, plain decimal prices, truncated whole volumes.
SELECT "date", "open", high, low, "close", adj_close, volume, company FROM {{typed_bars_raw}} r
