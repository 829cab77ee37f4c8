-- Current tick count and first / last instant per watchlist symbol.
WITH inst AS (SELECT DISTINCT symbol, "timestamp" FROM stored_ticks)
SELECT w.symbol, w.position, CAST(count(i."timestamp") AS BIGINT) AS ticks,
       min(i."timestamp") AS first_tick, max(i."timestamp") AS last_tick
FROM watchlist w LEFT JOIN inst i ON i.symbol = w.symbol
GROUP BY w.symbol, w.position
