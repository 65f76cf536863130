-- Per session: the last sixteen seqs, counts, last base score and last time.
WITH d AS (
  SELECT * FROM session_activity QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), v AS (
  SELECT *,
    CASE event_type WHEN 0 THEN 0.1::FLOAT WHEN 1 THEN 0.0::FLOAT WHEN 2 THEN 0.2::FLOAT
      WHEN 3 THEN 0.3::FLOAT WHEN 4 THEN 0.4::FLOAT WHEN 5 THEN 0.5::FLOAT WHEN 6 THEN 0.6::FLOAT
      ELSE 0.1::FLOAT END AS base
  FROM d
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    AND timestamp_unix IS NOT NULL AND bytes_transferred IS NOT NULL AND endpoint_hash IS NOT NULL
    AND bytes_transferred BETWEEN 0 AND 4294967295 AND endpoint_hash BETWEEN 0 AND 4294967295
), r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) AS rn FROM v
)
SELECT session_id, least(count(*), 16)::INTEGER AS event_count, count(*) AS total_events,
  list_sort(list(seq) FILTER (WHERE rn <= 16)) AS recent_seqs,
  arg_max(base, seq) AS last_base, arg_max(timestamp_unix, seq) AS last_event_time
FROM r GROUP BY session_id
