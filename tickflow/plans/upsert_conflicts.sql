-- Keys with at least two distinct versions among their distinct writes.
WITH writes AS (
  SELECT DISTINCT symbol, "timestamp", batch_id, position, name, price, price_change, pct_change, volume, date, hour, source
  FROM stored_ticks
), per_key AS (
  SELECT symbol, "timestamp", count(*) AS writes,
         count(DISTINCT (name, price, price_change, pct_change, volume, date, hour, source)) AS versions,
         arg_max(price, (batch_id, position)) AS final_price
  FROM writes GROUP BY symbol, "timestamp"
)
SELECT symbol, "timestamp", CAST(writes AS BIGINT) AS writes, CAST(versions AS BIGINT) AS versions, final_price
FROM per_key WHERE versions >= 2
