-- Each live-price request answered with the newest current tick of its upper-cased symbol.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, position DESC) AS rn
    FROM stored_ticks) WHERE rn = 1
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS r FROM cur) WHERE r = 1
)
SELECT t.call_id, upper(t.symbol) AS symbol, n.symbol IS NOT NULL AS found,
       CAST(n.price AS DOUBLE) AS price, CAST(n.price_change AS DOUBLE) AS price_change,
       CAST(n.pct_change AS DOUBLE) AS pct_change, n."timestamp" AS "timestamp"
FROM tool_calls t LEFT JOIN newest n ON n.symbol = upper(t.symbol)
WHERE t.tool = 'get_live_price'
