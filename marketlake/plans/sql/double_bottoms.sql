WITH moved AS (
  SELECT * FROM {{positive_close}} c
  QUALIFY "close" IS DISTINCT FROM lag("close") OVER (PARTITION BY company ORDER BY "date")),
near AS (
  SELECT *, lag("close") OVER w AS before, lead("close") OVER w AS after FROM moved WINDOW w AS (PARTITION BY company ORDER BY "date")),
lows AS (SELECT * FROM near WHERE "close" < before AND "close" < after),
highs AS (SELECT * FROM near WHERE "close" > before AND "close" > after),
patterns AS (
  SELECT l.company, l."date" AS first_low, l."close" AS low1, h."date" AS high, h."close" AS top, s."date" AS second_low, s."close" AS low2
  FROM lows l
  ASOF JOIN highs h ON h.company = l.company AND h."date" > l."date"
  ASOF JOIN lows s ON s.company = h.company AND s."date" > h."date"
  WHERE round(abs(s."close" - l."close") / l."close" * 100, 4) <= 2 AND round((h."close" / greatest(l."close", s."close") - 1) * 100, 4) >= 3),
outside AS (
  SELECT p.*, m."date" AS breakout, m."close" AS breakout_close
  FROM patterns p JOIN moved m ON m.company = p.company AND m."date" > p.second_low AND (m."close" > p.top OR m."close" < least(p.low1, p.low2))
  QUALIFY row_number() OVER (PARTITION BY p.company, p.first_low ORDER BY m."date") = 1)
SELECT company, first_low, high, second_low, breakout, breakout_close FROM outside WHERE breakout_close > top
