-- uses: processor_summary list_devices detect_alerts
SELECT 'summary' AS section, 1::BIGINT AS position, * EXCLUDE (sink, window_millis)
FROM processor_summary
UNION ALL BY NAME
SELECT 'devices' AS section, * EXCLUDE (window_millis, last_seen_ts), last_seen_ts AS ts
FROM list_devices
UNION ALL BY NAME
SELECT
    'alerts' AS section,
    row_number() OVER (
        ORDER BY ts DESC, device_id, metric, pattern, trigger_value, threshold
    ) AS position,
    device_id, metric, pattern, severity, ts,
    strftime(make_timestamp(ts % 86400000 * 1000), '%H:%M:%S') AS time_of_day,
    concat(
        'value ', regexp_replace(printf('%.2f', trigger_value), '\.?0?0$', ''),
        ' vs threshold ', regexp_replace(printf('%.2f', threshold), '\.?0?0$', ''),
        if(consecutive_count > 1, ' · ' || consecutive_count || ' consecutive', '')
    ) AS detail
FROM detect_alerts
QUALIFY position <= 25
