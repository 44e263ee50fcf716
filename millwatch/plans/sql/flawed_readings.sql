-- uses: blank_text
SELECT
    ts, arrival_ts,
    trim(coalesce(device_id, ''), blank) = '' AS blank_device,
    trim(coalesce(site, ''), blank) = '' AS blank_site,
    trim(coalesce(metric, ''), blank) = '' AS blank_metric,
    value IS NULL AS null_value,
    NOT isfinite(coalesce(value, 0)) AS non_finite,
    coalesce(ts, 0) <= 0 AS missing_ts,
    if(blank_device, 'unknown', device_id) AS device_id
FROM (SELECT *, (FROM blank_text) AS blank FROM readings)
