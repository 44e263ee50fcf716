-- uses: normalize_readings latest_reading detect_alerts
SELECT
    (SELECT count(*) FROM normalize_readings) AS processed,
    (SELECT count(*) FROM readings WHERE NOT isfinite(value)) AS rejected,
    (SELECT count(*) FROM latest_reading) AS active_keys,
    count(*) FILTER (pattern = 'OVERHEAT') AS overheats,
    count(*) FILTER (pattern = 'FLATLINE') AS flatlines,
    count(*) FILTER (pattern = 'SPIKE') AS spikes,
    count(*) FILTER (pattern = 'DROPOUT') AS dropouts,
    count(*) AS alerts_fired
FROM detect_alerts
