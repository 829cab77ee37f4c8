-- Last write per (symbol, timestamp) of the tick store, all columns kept.
SELECT symbol, "timestamp", name, price, price_change, pct_change, volume, date, hour, source, batch_id, position
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
  FROM stored_ticks
) WHERE rn = 1
