-- Current ticks and ticks moving more than 1 percent per symbol and UTC hour.
WITH cur AS (
  SELECT symbol, "timestamp", pct_change FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
)
SELECT symbol, date_trunc('hour', "timestamp") AS hour_start, CAST(count(*) AS BIGINT) AS ticks,
       CAST(count(*) FILTER (WHERE abs(pct_change) > 1.0) AS BIGINT) AS anomalies
FROM cur GROUP BY symbol, date_trunc('hour', "timestamp")
