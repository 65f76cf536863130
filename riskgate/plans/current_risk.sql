-- Per user: final score of the latest valid session action.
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
), l AS (
  SELECT *, lag(base) OVER w AS prev_base, lag(timestamp_unix) OVER w AS prev_time
  FROM v WINDOW w AS (PARTITION BY session_id ORDER BY seq)
), vel AS (
  SELECT *, timestamp_unix - prev_time AS elapsed,
    CASE WHEN prev_time IS NULL OR prev_time = 0 OR timestamp_unix - prev_time <= 0 THEN 0.0::FLOAT
      ELSE least(greatest((base - prev_base) / (timestamp_unix - prev_time)::FLOAT, 0.0::FLOAT), 1.0::FLOAT)
    END AS velocity
  FROM l
), s AS (
  SELECT *, least(greatest(base + velocity * 0.3::FLOAT, 0.0::FLOAT), 1.0::FLOAT) AS score FROM vel
), scored AS (
  SELECT *,
    CASE WHEN score < 0.3::FLOAT THEN 'ALLOW' WHEN score < 0.45::FLOAT THEN 'MFA_REQUIRED' ELSE 'BLOCK' END AS decision,
    CASE WHEN score < 0.3::FLOAT THEN 'LOW' WHEN score < 0.6::FLOAT THEN 'MEDIUM'
      WHEN score < 0.8::FLOAT THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
  FROM s
)
SELECT user_id, arg_max(score, seq) AS current_risk_score, max(seq) AS last_seq,
  arg_max(timestamp_unix, seq) AS last_event_time
FROM scored GROUP BY user_id
