SELECT "date", "open", high, low, "close", adj_close, volume, company,
  CASE
    WHEN company IS NULL OR regexp_full_match(company, '\s*') THEN 'no_company'
    WHEN "date" IS NULL THEN 'bad_date'
    WHEN "open" IS NULL OR high IS NULL OR low IS NULL OR "close" IS NULL OR adj_close IS NULL
         OR NOT ("open" > 0) OR NOT (high > 0) OR NOT (low > 0) OR NOT ("close" > 0) THEN 'bad_price'
    WHEN raw_volume IS NULL OR NOT regexp_full_match(raw_volume, '\s*([+-]?\d+)(\.\d*)?\s*')
         OR TRY_CAST(trim(raw_volume) AS DOUBLE) < 0 THEN 'bad_volume'
    WHEN low > "open" OR low > "close" OR low > high OR high < "open" OR high < "close" THEN 'bad_range'
  END AS reason
FROM {{typed_bars_raw}} r
