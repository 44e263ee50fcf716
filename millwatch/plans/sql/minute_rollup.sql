-- uses: normalize_readings
SELECT
    device_id, metric, ts // 60000 * 60000 AS minute_ts,
    count(*) AS count, avg(value) AS mean, min(value) AS min, max(value) AS max,
    stddev_pop(value) AS std_dev,
    first(value ORDER BY ts, seq) AS first_value,
    last(value ORDER BY ts, seq) AS last_value
FROM normalize_readings
GROUP BY ALL
