SELECT seq, ticker, trade_date, "time", volume, volume * averagePrice AS notional
FROM {{unique_ticks}} t WHERE volume >= 100000
