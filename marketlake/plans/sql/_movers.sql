-- Clean open/close bars with a non-zero open and their open-to-close change in percent.
SELECT company, "date", "open", "close", ("close" - "open") / "open" * 100.0 AS pct_change
FROM {{typed_bars}} t
WHERE company IS NOT NULL AND "date" IS NOT NULL AND "open" IS NOT NULL AND "close" IS NOT NULL AND "open" <> 0
QUALIFY row_number() OVER (PARTITION BY company, "date" ORDER BY "close" DESC, "open" DESC) = 1
