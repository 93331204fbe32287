WITH c AS (
  SELECT * FROM minute_bars
  WHERE CAST("time" AS DATE) BETWEEN DATE '2023-12-11' AND DATE '2023-12-11'
  QUALIFY row_number() OVER (PARTITION BY ticker, "time" ORDER BY fetched_at DESC, "open" DESC NULLS LAST, high DESC, low DESC, "close" DESC, volume DESC NULLS LAST) = 1)
SELECT ticker, list({'time': strftime("time", '%Y-%m-%d %H:%M:%S'), 'open': "open", 'high': high, 'low': low,
                     'close': "close", 'volume': volume} ORDER BY "time") AS bars
FROM c GROUP BY ticker
