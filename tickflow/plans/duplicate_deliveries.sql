-- Message texts carried by two or more distinct records.
WITH rec AS (SELECT DISTINCT shard_id, sequence_number, arrival_time, data FROM delivery_records)
SELECT data, CAST(count(*) AS BIGINT) AS copies, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM rec GROUP BY data HAVING count(*) >= 2
