SELECT i.instrument_id, i.ticker, i.asset_class,
  (SELECT count(DISTINCT seq) FROM ticks t WHERE t.ticker = i.ticker) AS ticks,
  (SELECT count(DISTINCT (ticker, "time")) FROM minute_bars m WHERE m.ticker = i.ticker) AS minute_bars,
  (SELECT count(DISTINCT "date") FROM equity_bars_raw e WHERE e.company = i.ticker) AS equity_days,
  (SELECT count(*) FROM topic_messages tm WHERE tm.topic = 'coin' AND decode(tm.msg_key) = i.name) AS coin_messages
FROM instruments i
