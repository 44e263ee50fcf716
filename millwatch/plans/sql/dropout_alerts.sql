-- uses: last_arrival latest_reading
SELECT
    concat_ws(':', device_id, 'DROPOUT', (FROM last_arrival)) AS alert_id,
    device_id, site, metric, 'DROPOUT' AS pattern, 'CRITICAL' AS severity,
    0::DOUBLE AS trigger_value, 30000::DOUBLE AS threshold, 0 AS consecutive_count,
    0::DOUBLE AS window_mean, (FROM last_arrival) AS ts
FROM latest_reading
WHERE stale
