-- uses: blank_text
SELECT
    seq,
    if(trim(coalesce(device_id, ''), blank) = '', 'unknown', device_id) AS device_id,
    if(trim(coalesce(site, ''), blank) = '', 'default', site) AS site,
    if(trim(coalesce(metric, ''), blank) = '', 'value', metric) AS metric,
    coalesce(value, 0) AS value,
    if(ts > 0, ts, arrival_ts) AS ts,
    arrival_ts
FROM (SELECT *, (FROM blank_text) AS blank FROM readings)
WHERE value IS NULL OR isfinite(value)
