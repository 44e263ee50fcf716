-- uses: normalize_readings halfway
WITH limits AS (
    SELECT
        device_id, metric,
        count(*) AS train_readings, median(value) AS centre, mad(value) AS mad,
        median(value) + 4 * 1.4826 * mad(value) AS threshold
    FROM normalize_readings
    WHERE arrival_ts < (FROM halfway)
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT
    limits.*,
    count(value) AS test_readings,
    count(*) FILTER (value > threshold) AS over_learned,
    count(*) FILTER (value > 100) AS over_fixed
FROM limits
LEFT JOIN (FROM normalize_readings WHERE arrival_ts >= (FROM halfway)) USING (device_id, metric)
GROUP BY ALL
