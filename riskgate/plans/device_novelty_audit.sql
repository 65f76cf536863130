-- Per user: new devices, new locations and devices wrongly called known.
WITH d AS (
  SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), v AS (
  SELECT * FROM d
  WHERE user_id IS NOT NULL AND timestamp_unix IS NOT NULL AND device_hash IS NOT NULL
    AND ip_hash IS NOT NULL AND geo_hash IS NOT NULL AND failed_attempts IS NOT NULL
    AND ip_hash BETWEEN 0 AND 4294967295 AND geo_hash BETWEEN 0 AND 4294967295
    AND failed_attempts BETWEEN 0 AND 255
), p AS (
  SELECT seq, user_id, 0 AS slot, device_hash & 2047 AS pos FROM v
  UNION ALL SELECT seq, user_id, 1, (device_hash >> 11) & 2047 FROM v
  UNION ALL SELECT seq, user_id, 2, ((device_hash & 2047) * 433) & 2047 FROM v
  UNION ALL SELECT seq, user_id, 3, geo_hash & 2047 FROM v
  UNION ALL SELECT seq, user_id, 4, (geo_hash >> 11) & 2047 FROM v
  UNION ALL SELECT seq, user_id, 5, ((geo_hash & 2047) * 433) & 2047 FROM v
), f AS (
  SELECT user_id, pos, min(seq) AS first_seq FROM p GROUP BY user_id, pos
), k AS (
  SELECT p.seq,
    bool_and(CASE WHEN p.slot < 3 THEN f.first_seq < p.seq END) AS known_device,
    bool_and(CASE WHEN p.slot >= 3 THEN f.first_seq < p.seq END) AS known_location
  FROM p JOIN f USING (user_id, pos) GROUP BY p.seq
), flagged AS (
  SELECT v.*, k.known_device, k.known_location,
    ((timestamp_unix % 86400) + 86400) % 86400 // 3600 AS h
  FROM v JOIN k USING (seq)
), hv AS (
  SELECT seq, user_id, 0 AS slot, device_hash AS x FROM v
  UNION ALL SELECT seq, user_id, 1, geo_hash FROM v
), fx AS (
  SELECT user_id, x, min(seq) AS first_seq FROM hv GROUP BY user_id, x
), seen AS (
  SELECT hv.seq, fx.first_seq < hv.seq AS device_seen FROM hv JOIN fx USING (user_id, x) WHERE hv.slot = 0
)
SELECT user_id, count(*) AS logins,
  count(*) FILTER (WHERE NOT known_device) AS new_devices,
  count(*) FILTER (WHERE NOT known_location) AS new_locations,
  count(*) FILTER (WHERE known_device AND NOT device_seen) AS false_known
FROM flagged JOIN seen USING (seq) GROUP BY user_id
