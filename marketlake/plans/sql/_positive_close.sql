-- One bar per (company, date) with a positive close: the largest.
SELECT company, "date", max("close") AS "close" FROM {{typed_bars}} t
WHERE company IS NOT NULL AND "date" IS NOT NULL AND "close" > 0 GROUP BY ALL
