SELECT ticker, CAST(sum(volume) AS BIGINT) AS total_volume FROM {{current_bars}} c GROUP BY ticker
