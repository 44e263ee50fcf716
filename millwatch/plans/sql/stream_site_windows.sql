-- uses: normalize_readings
SELECT
    site, metric, window_start,
    count(*) AS count, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM (SELECT *, (ts // 10000 - unnest(range(6))) * 10000 AS window_start FROM normalize_readings)
GROUP BY ALL
