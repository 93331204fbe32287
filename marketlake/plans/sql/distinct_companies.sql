SELECT DISTINCT company FROM equity_bars_raw
