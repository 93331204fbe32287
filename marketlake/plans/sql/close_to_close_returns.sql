SELECT company, "date", "close",
  lag("date") OVER w AS prev_date,
  lag("close") OVER w AS prev_close,
  CASE WHEN lag("close") OVER w <> 0 THEN "close" / lag("close") OVER w - 1.0 END AS daily_return
FROM {{clean_close}} c
WINDOW w AS (PARTITION BY company ORDER BY "date")
