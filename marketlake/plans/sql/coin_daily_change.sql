SELECT "Name", "Date", "Open", "Close",
  CASE WHEN "Open" <> 0 THEN ("Close" - "Open") / "Open" * 100.0 END AS "PercentageChange"
FROM {{curated_coin}} c
