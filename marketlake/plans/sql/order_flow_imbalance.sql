WITH a AS (
  SELECT ticker, trade_date,
    CAST(coalesce(sum(coalesce(volume, 0)) FILTER (WHERE "orderType" = 'Buy Up'), 0) AS BIGINT) AS buy_volume,
    CAST(coalesce(sum(coalesce(volume, 0)) FILTER (WHERE "orderType" = 'Sell Down'), 0) AS BIGINT) AS sell_volume,
    CAST(coalesce(sum(coalesce(volume, 0)) FILTER (WHERE "orderType" IS NULL OR "orderType" NOT IN ('Buy Up', 'Sell Down')), 0) AS BIGINT) AS other_volume
  FROM {{unique_ticks}} t GROUP BY ticker, trade_date)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
  THEN CAST(buy_volume - sell_volume AS DOUBLE) / CAST(buy_volume + sell_volume AS DOUBLE) END AS imbalance
FROM a
