SELECT "date",
  count(*) FILTER (WHERE "close" > "open") AS advancers,
  count(*) FILTER (WHERE "close" < "open") AS decliners,
  count(*) FILTER (WHERE "close" = "open") AS unchanged
FROM {{clean_open_close}} c
GROUP BY "date"
