-- uses: normalize_readings
SELECT device_id, metric, ts // 10000 * 10000 AS bucket_ts, avg(value) AS mean
FROM normalize_readings
GROUP BY ALL
