-- uses: normalize_readings minute_rollup
WITH overall AS (
    SELECT device_id, metric, avg(value) AS centre, stddev_pop(value) AS scale
    FROM normalize_readings
    GROUP BY ALL
)
SELECT
    device_id, metric, minute_ts,
    (mean - centre) / scale AS level,
    std_dev / scale AS spread,
    (last_value - first_value) / scale AS trend
FROM minute_rollup JOIN overall USING (device_id, metric)
WHERE scale > 1e-9 AND count >= 5
