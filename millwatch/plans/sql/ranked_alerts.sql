SELECT
    (row_number() OVER (
        ORDER BY ts DESC, device_id, metric, pattern, trigger_value, alert_id, site, severity,
            threshold, consecutive_count, window_mean
    ))::INT AS position,
    *
FROM alert_log
