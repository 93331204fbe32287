WITH c AS (SELECT "Name", "Date", "Close" FROM {{curated_coin}} x),
r AS (
  SELECT a."Name", a."Date", CASE WHEN b."Close" <> 0 THEN a."Close" / b."Close" - 1.0 END AS ret
  FROM c a JOIN c b ON a."Name" = b."Name" AND b."Date" = a."Date" - INTERVAL 1 DAY),
v AS (SELECT * FROM r WHERE ret IS NOT NULL),
p AS (
  SELECT x."Name" AS name_a, y."Name" AS name_b, count(*) AS days, corr(x.ret, y.ret) AS c,
         var_pop(x.ret) AS vx, var_pop(y.ret) AS vy
  FROM v x JOIN v y ON x."Date" = y."Date" AND x."Name" < y."Name"
  GROUP BY 1, 2)
SELECT name_a, name_b, days, CASE WHEN vx > 0 AND vy > 0 THEN c END AS correlation FROM p WHERE days >= 10
