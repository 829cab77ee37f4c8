-- Hourly OHLC, tick count, volume and VWAP per symbol over current ticks.
WITH cur AS (
  SELECT symbol, "timestamp", CAST(price AS DOUBLE) AS price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
)
SELECT symbol, date_trunc('hour', "timestamp") AS hour_start,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "timestamp") AS close, CAST(count(*) AS BIGINT) AS ticks,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CASE WHEN coalesce(sum(volume), 0) <> 0
            THEN sum(CASE WHEN volume IS NOT NULL THEN price * volume END) / sum(volume) END AS vwap
FROM cur GROUP BY symbol, date_trunc('hour', "timestamp")
