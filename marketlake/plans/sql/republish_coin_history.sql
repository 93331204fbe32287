SELECT "Name", CAST(date_trunc('month', "Date") AS DATE) AS "month",
  list({'Name': "Name", 'Symbol': "Symbol", 'Date': strftime("Date", '%Y-%m-%d'), 'Open': "Open", 'High': "High",
        'Low': "Low", 'Close': "Close", 'Volume': "Volume", 'Market Cap': "Market Cap"} ORDER BY "Date") AS bars
FROM {{curated_coin}} c
GROUP BY "Name", CAST(date_trunc('month', "Date") AS DATE)
