-- Newest 100 current ticks per symbol, recency 1 = newest.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
), ranked AS (
  SELECT symbol, "timestamp", CAST(price AS DOUBLE) AS price, CAST(pct_change AS DOUBLE) AS pct_change, volume,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS INTEGER) AS recency
  FROM cur)
SELECT * FROM ranked WHERE recency <= 100
