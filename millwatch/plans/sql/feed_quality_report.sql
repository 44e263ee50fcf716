-- uses: flawed_readings
SELECT
    device_id,
    count(*) AS readings,
    count(*) FILTER (blank_device) AS blank_device,
    count(*) FILTER (blank_site) AS blank_site,
    count(*) FILTER (blank_metric) AS blank_metric,
    count(*) FILTER (null_value) AS null_value,
    count(*) FILTER (non_finite) AS non_finite,
    count(*) FILTER (missing_ts) AS missing_ts,
    count(*) FILTER (
        NOT (blank_device OR blank_site OR blank_metric OR null_value OR non_finite OR missing_ts)
    ) / count(*) AS clean_share
FROM flawed_readings
GROUP BY device_id
