-- Every distinct session-action delivery with the first failing validity check.
WITH d AS (
  SELECT * FROM session_activity QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
SELECT *,
  CASE
    WHEN session_id IS NULL OR user_id IS NULL OR event_type IS NULL OR timestamp_unix IS NULL
      OR bytes_transferred IS NULL OR endpoint_hash IS NULL THEN 'null_field'
    WHEN bytes_transferred NOT BETWEEN 0 AND 4294967295 THEN 'bytes_out_of_range'
    WHEN endpoint_hash NOT BETWEEN 0 AND 4294967295 THEN 'endpoint_out_of_range'
  END AS reason
FROM d
