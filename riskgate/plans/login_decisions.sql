-- Rules-and-history login decisions (no model), float32 throughout.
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
), r AS (
  SELECT *,
    CASE WHEN h BETWEEN 9 AND 18 THEN 0.0::FLOAT WHEN h BETWEEN 19 AND 22 THEN 0.3::FLOAT
      WHEN h >= 22 OR h < 6 THEN 1.0::FLOAT ELSE 0.5::FLOAT END AS tod,
    CASE WHEN failed_attempts >= 5 THEN 1.0::FLOAT WHEN failed_attempts >= 3 THEN 0.7::FLOAT
      WHEN failed_attempts >= 1 THEN 0.3::FLOAT ELSE 0.0::FLOAT END AS fail
  FROM flagged
), s AS (
  SELECT *, least(greatest(
      tod * 0.25::FLOAT + fail * 0.30::FLOAT
      + (CASE WHEN known_device THEN 0.0::FLOAT ELSE 1.0::FLOAT END) * 0.25::FLOAT
      + (CASE WHEN known_location THEN 0.0::FLOAT ELSE 0.5::FLOAT END) * 0.20::FLOAT,
    0.0::FLOAT), 1.0::FLOAT) AS rule_score
  FROM r
), t AS (
  SELECT *, least(greatest(rule_score * 0.6::FLOAT + 0.0::FLOAT * 0.4::FLOAT, 0.0::FLOAT), 1.0::FLOAT) AS score FROM s
)
SELECT seq, user_id, known_device, known_location, rule_score, 0.0::FLOAT AS ml_score, score,
  CASE WHEN score < 0.3::FLOAT THEN 'ALLOW' WHEN score < 0.45::FLOAT THEN 'MFA_REQUIRED' ELSE 'BLOCK' END AS decision,
  CASE WHEN score < 0.3::FLOAT THEN 'LOW' WHEN score < 0.6::FLOAT THEN 'MEDIUM'
    WHEN score < 0.8::FLOAT THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
FROM t
