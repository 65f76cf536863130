-- Per user: login count, mean UTC hour and undivided sum of squared deviations.
WITH d AS (
  SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), v AS (
  SELECT * FROM d
  WHERE user_id IS NOT NULL AND timestamp_unix IS NOT NULL AND device_hash IS NOT NULL
    AND ip_hash IS NOT NULL AND geo_hash IS NOT NULL AND failed_attempts IS NOT NULL
    AND ip_hash BETWEEN 0 AND 4294967295 AND geo_hash BETWEEN 0 AND 4294967295
    AND failed_attempts BETWEEN 0 AND 255
), h AS (
  SELECT user_id, ((timestamp_unix % 86400) + 86400) % 86400 // 3600 AS h FROM v
)
SELECT user_id, count(*) AS login_count, sum(h)::DOUBLE / count(*) AS login_hour_mean,
  (count(*) * sum(h * h) - sum(h) * sum(h))::DOUBLE / count(*) AS login_hour_m2
FROM h GROUP BY user_id
