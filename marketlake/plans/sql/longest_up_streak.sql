WITH f AS (
  SELECT company, "date",
    coalesce("close" > lag("close") OVER (PARTITION BY company ORDER BY "date"), false) AS up
  FROM {{clean_close}} c),
g AS (
  SELECT *, sum(CASE WHEN up THEN 0 ELSE 1 END) OVER (PARTITION BY company ORDER BY "date"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f),
runs AS (
  SELECT company, run, count(*) FILTER (WHERE up) AS len, max("date") FILTER (WHERE up) AS end_date
  FROM g GROUP BY company, run),
best AS (
  SELECT company, len, end_date FROM runs
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY len DESC, end_date ASC NULLS LAST) = 1)
SELECT company, CAST(len AS BIGINT) AS longest_streak, CASE WHEN len > 0 THEN end_date END AS streak_end
FROM best
