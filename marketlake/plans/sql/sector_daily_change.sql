SELECT i.company_type, m."date", count(*) AS companies, avg(m.pct_change) AS avg_change
FROM {{movers}} m
JOIN (SELECT ticker, company_type FROM instruments WHERE ticker IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY instrument_id) = 1) i ON m.company = i.ticker
GROUP BY i.company_type, m."date"
