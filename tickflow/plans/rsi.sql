-- 14-tick simple-mean RSI on each symbol's newest 100 current ticks (exact cents, ties to even).
WITH cur AS (
  SELECT symbol, "timestamp", price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
), frame AS (
  SELECT * FROM (
    SELECT symbol, "timestamp", CAST(round(price * 100) AS BIGINT) AS cents,
           row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS recency
    FROM cur) WHERE recency <= 100
), moves AS (
  SELECT symbol, "timestamp",
         coalesce(cents - lag(cents) OVER (PARTITION BY symbol ORDER BY "timestamp"), 0) AS d
  FROM frame
), sums AS (
  SELECT symbol, "timestamp",
         sum(greatest(d, 0)) OVER w AS g, sum(greatest(-d, 0)) OVER w AS l
  FROM moves
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, "timestamp",
       CASE WHEN l = 0 THEN 50.0 ELSE round_even(10000.0 * g / (g + l), 0) / 100.0 END AS rsi
FROM sums
