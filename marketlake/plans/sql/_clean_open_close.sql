-- One bar per (company, date) with open and close: largest close, then largest open.
SELECT company, "date", "open", "close"
FROM {{typed_bars}} t
WHERE company IS NOT NULL AND "date" IS NOT NULL AND "open" IS NOT NULL AND "close" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company, "date" ORDER BY "close" DESC, "open" DESC) = 1
