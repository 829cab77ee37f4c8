-- 7/20/50-tick means (exact cents, ties to even) on each symbol's newest 100 current ticks.
WITH cur AS (
  SELECT symbol, "timestamp", price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
), frame AS (
  SELECT * FROM (
    SELECT symbol, "timestamp", price, CAST(round(price * 100) AS BIGINT) AS cents,
           row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS recency
    FROM cur) WHERE recency <= 100
)
SELECT symbol, "timestamp", CAST(price AS DOUBLE) AS price,
  round_even(sum(cents) OVER w7 / count(*) OVER w7, 0) / 100.0 AS ma7,
  round_even(sum(cents) OVER w20 / count(*) OVER w20, 0) / 100.0 AS ma20,
  round_even(sum(cents) OVER w50 / count(*) OVER w50, 0) / 100.0 AS ma50
FROM frame
WINDOW w7 AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
