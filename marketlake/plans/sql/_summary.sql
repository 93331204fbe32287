-- Current minute bars with the Monday of their week.
SELECT ticker, CAST(date_trunc('week', "time") AS DATE) AS week_start, "time", "open", high, low, volume FROM {{current_bars}} c
