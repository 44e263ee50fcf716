-- uses: normalize_readings
WITH intervals AS (
    SELECT arrival_ts // 10000 * 10000 AS interval_ts, count(*) AS readings
    FROM normalize_readings
    GROUP BY ALL
), totals AS (
    SELECT
        *,
        (sum(readings) OVER (ORDER BY interval_ts))::BIGINT AS processed,
        interval_ts + 10000 - (SELECT min(arrival_ts) FROM readings) AS elapsed
    FROM intervals
)
SELECT
    * EXCLUDE (elapsed),
    floor(10 * (processed / (elapsed / 1000)) + 0.5) / 10 AS readings_per_second
FROM totals
