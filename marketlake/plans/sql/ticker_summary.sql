WITH a AS (
  SELECT ticker, CAST(sum(volume) AS BIGINT) AS total_volume, max(high) AS max_high, min(low) AS min_low,
    min("time") AS ft, arg_min_null("open", "time") AS first_open_value,
    max("time") AS et, arg_max_null("open", "time") AS end_open_value
  FROM {{current_bars}} c GROUP BY ticker),
i AS (SELECT ticker, company_type FROM instruments WHERE ticker IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY instrument_id) = 1)
SELECT a.ticker, i.company_type AS "companyType", total_volume, max_high, min_low,
  strftime(ft, '%Y-%m-%d %H:%M:%S') AS first_time, first_open_value,
  strftime(et, '%Y-%m-%d %H:%M:%S') AS end_time, end_open_value,
  CASE WHEN min_low <> 0 THEN (max_high - min_low) / min_low * 100.0 END AS price_range_percent,
  CASE WHEN first_open_value <> 0 THEN (end_open_value - first_open_value) / first_open_value * 100.0 END AS growth
FROM a LEFT JOIN i ON a.ticker = i.ticker
