-- uses: halfway machine_buckets
WITH points AS (
    SELECT *, bucket_ts < (FROM halfway) AS trains
    FROM machine_buckets
    WHERE temperature_c IS NOT NULL AND current_a IS NOT NULL
), fitted AS (
    SELECT
        device_id,
        count(*) AS train_points,
        regr_slope(temperature_c, current_a) AS slope,
        regr_intercept(temperature_c, current_a) AS intercept
    FROM points
    WHERE trains
    GROUP BY device_id
    HAVING count(*) >= 10 AND stddev_pop(current_a) > 1e-9
)
SELECT
    fitted.*,
    count(bucket_ts) AS test_points,
    sqrt(avg((temperature_c - intercept - slope * current_a) ^ 2)) AS test_rmse
FROM fitted LEFT JOIN (FROM points WHERE NOT trains) USING (device_id)
GROUP BY ALL
