-- uses: normalize_readings
WITH trends AS (
    SELECT
        device_id, ts // 60000 * 60000 AS minute_ts,
        count(*) AS readings,
        regr_slope(value, ts % 60000 / 1000) AS slope,
        regr_intercept(value, ts % 60000 / 1000) + 60 * slope AS level
    FROM normalize_readings
    WHERE metric = 'temperature_c'
    GROUP BY device_id, minute_ts
    HAVING count(DISTINCT ts) >= 5
)
SELECT *, (100 - level) / slope AS seconds_left
FROM trends
WHERE slope > 1e-9 AND level < 100 AND seconds_left <= 300
