-- Current ticks of the watchlist symbols, requested upper-cased without trimming.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
)
SELECT symbol, "timestamp", CAST(price AS DOUBLE) AS price, CAST(pct_change AS DOUBLE) AS pct_change, volume
FROM cur WHERE symbol IN (SELECT upper(symbol) FROM watchlist)
