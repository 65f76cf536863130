-- Per raw event table: rows, distinct seqs and repeated deliveries.
SELECT 'login_attempts' AS table_name, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
  count(*) - count(DISTINCT seq) AS repeated_rows FROM login_attempts
UNION ALL SELECT 'session_activity', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq) FROM session_activity
UNION ALL SELECT 'api_requests', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq) FROM api_requests
UNION ALL SELECT 'signed_messages', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq) FROM signed_messages
