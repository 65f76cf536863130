-- Per valid login: count, mean UTC hour and m2 of the user's logins up to it.
WITH d AS (
  SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), v AS (
  SELECT * FROM d
  WHERE user_id IS NOT NULL AND timestamp_unix IS NOT NULL AND device_hash IS NOT NULL
    AND ip_hash IS NOT NULL AND geo_hash IS NOT NULL AND failed_attempts IS NOT NULL
    AND ip_hash BETWEEN 0 AND 4294967295 AND geo_hash BETWEEN 0 AND 4294967295
    AND failed_attempts BETWEEN 0 AND 255
), h AS (
  SELECT seq, user_id, ((timestamp_unix % 86400) + 86400) % 86400 // 3600 AS h FROM v
), r AS (
  SELECT seq, user_id, count(*) OVER w AS n, sum(h) OVER w AS s1, sum(h * h) OVER w AS s2
  FROM h WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, user_id, n AS login_count, s1::DOUBLE / n AS login_hour_mean,
  (n * s2 - s1 * s1)::DOUBLE / n AS login_hour_m2
FROM r
