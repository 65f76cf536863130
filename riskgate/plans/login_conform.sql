-- Every distinct login delivery with the first failing validity check.
WITH d AS (
  SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
SELECT *,
  CASE
    WHEN user_id IS NULL OR timestamp_unix IS NULL OR device_hash IS NULL OR ip_hash IS NULL
      OR geo_hash IS NULL OR failed_attempts IS NULL THEN 'null_field'
    WHEN ip_hash NOT BETWEEN 0 AND 4294967295 THEN 'ip_out_of_range'
    WHEN geo_hash NOT BETWEEN 0 AND 4294967295 THEN 'geo_out_of_range'
    WHEN failed_attempts NOT BETWEEN 0 AND 255 THEN 'failed_out_of_range'
  END AS reason
FROM d
