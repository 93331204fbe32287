-- One bar per (company, date) with a close: the copy with the largest close.
SELECT company, "date", "close"
FROM {{typed_bars}} t
WHERE company IS NOT NULL AND "date" IS NOT NULL AND "close" IS NOT NULL
GROUP BY company, "date", "close"
QUALIFY row_number() OVER (PARTITION BY company, "date" ORDER BY "close" DESC) = 1
