-- 20-tick Bollinger bands on each symbol's newest 100 current ticks: the mean and the sample
-- deviation of the prices in cents, each rounded half to even, bands at two deviations.
WITH cur AS (
  SELECT symbol, "timestamp", price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
), frame AS (
  SELECT * FROM (
    SELECT symbol, "timestamp", CAST(round(price * 100) AS HUGEINT) AS c,
           row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS recency
    FROM cur) WHERE recency <= 100
), sums AS (
  SELECT symbol, "timestamp", count(*) OVER w AS n, sum(c) OVER w AS s, sum(c * c) OVER w AS q
  FROM frame
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), var AS (
  SELECT *, n * q - s * s AS num, CASE WHEN n > 1 THEN n * (n - 1) ELSE 1 END AS den,
         round_even(CAST(s AS DOUBLE) / n, 0) AS mid
  FROM sums
), est AS (
  SELECT *, CAST(floor(sqrt(CAST(num AS DOUBLE) / CAST(den AS DOUBLE))) AS HUGEINT) AS q0 FROM var
), root AS (
  SELECT *, CASE WHEN (q0 + 1) * (q0 + 1) * den <= num THEN q0 + 1
                 WHEN q0 * q0 * den > num THEN q0 - 1 ELSE q0 END AS r FROM est
), std AS (
  SELECT *, CASE WHEN n <= 1 THEN 0
                 WHEN 4 * num > (2 * r + 1) * (2 * r + 1) * den THEN r + 1
                 WHEN 4 * num < (2 * r + 1) * (2 * r + 1) * den THEN r
                 ELSE r + r % 2 END AS sd FROM root
)
SELECT symbol, "timestamp", mid / 100.0 AS bb_mid, CAST(sd AS DOUBLE) / 100.0 AS bb_std,
       (mid + 2 * CAST(sd AS DOUBLE)) / 100.0 AS bb_upper, (mid - 2 * CAST(sd AS DOUBLE)) / 100.0 AS bb_lower
FROM std
