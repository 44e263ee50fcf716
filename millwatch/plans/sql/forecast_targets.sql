-- uses: bucket_means halfway
SELECT device_id, bucket_ts, mean AS actual, lag(mean) OVER in_time AS previous
FROM bucket_means
WHERE metric = 'temperature_c'
WINDOW in_time AS (PARTITION BY device_id ORDER BY bucket_ts)
QUALIFY lag(bucket_ts, 3) OVER in_time = bucket_ts - 30000 AND bucket_ts >= (FROM halfway)
