-- uses: bucket_means
SELECT
    device_id, bucket_ts,
    max(mean) FILTER (metric = 'temperature_c') AS temperature_c,
    max(mean) FILTER (metric = 'current_a') AS current_a,
    max(mean) FILTER (metric = 'vibration_mm_s') AS vibration_mm_s
FROM bucket_means
GROUP BY ALL
