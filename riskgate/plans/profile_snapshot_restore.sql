-- Per user: the valid snapshot with the largest restore_seq.
WITH ok AS (
  SELECT * FROM profile_snapshots
  WHERE restore_seq IS NOT NULL AND user_id IS NOT NULL AND login_hour_mean IS NOT NULL
    AND login_hour_m2 IS NOT NULL AND login_count IS NOT NULL AND bytes_per_session_mean IS NOT NULL
    AND bytes_per_session_variance IS NOT NULL AND current_risk_score IS NOT NULL
    AND last_seen_unix IS NOT NULL AND as_of_unix IS NOT NULL AND bloom_filter IS NOT NULL
    AND octet_length(bloom_filter) = 256
)
SELECT user_id, restore_seq, login_hour_mean, login_hour_m2, login_count, bytes_per_session_mean,
  bytes_per_session_variance, current_risk_score, last_seen_unix, as_of_unix, bloom_filter
FROM ok QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY restore_seq DESC) = 1
