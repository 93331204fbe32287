WITH g AS (
  SELECT company, "date", "open",
    lag("close") OVER (PARTITION BY company ORDER BY "date") AS prev_close
  FROM {{clean_open_close}} c),
p AS (
  SELECT *, ("open" - prev_close) / prev_close * 100.0 AS gap_pct FROM g WHERE prev_close <> 0)
SELECT company, "date", prev_close, "open", gap_pct, CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM p WHERE abs(gap_pct) >= 2
