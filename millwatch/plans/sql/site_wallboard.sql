-- uses: latest_reading
WITH hottest AS (
    SELECT site, device_id AS hottest_device, value AS hottest_value
    FROM latest_reading
    WHERE metric = 'temperature_c' AND NOT stale
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY value DESC, device_id) = 1
), counts AS (
    SELECT
        site,
        count(DISTINCT device_id) AS devices,
        count(*) AS series,
        count(*) FILTER (stale) AS stale_series
    FROM latest_reading
    GROUP BY site
)
FROM counts LEFT JOIN hottest USING (site)
