-- ISO text and UTC date, hour and minute of each quote attempt.
SELECT attempt_id,
  strftime(quote_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN microsecond(quote_time AT TIME ZONE 'UTC') % 1000000 <> 0
            THEN '.' || lpad(CAST(microsecond(quote_time AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    || '+00:00' AS ts_text,
  strftime(quote_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
  strftime(quote_time AT TIME ZONE 'UTC', '%H') AS hour,
  strftime(quote_time AT TIME ZONE 'UTC', '%M') AS minute
FROM wire_quotes
