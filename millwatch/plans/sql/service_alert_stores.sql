-- uses: blank_text detect_alerts
WITH asked AS (
    SELECT
        *,
        trim(coalesce(device_id, ''), (FROM blank_text)) = '' AS any_device,
        trim(coalesce(severity, ''), (FROM blank_text)) = '' AS any_severity,
        translate(severity, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS level
    FROM alert_requests
), written AS (
    SELECT
        *,
        count(*) OVER () AS alerts_fired,
        row_number() OVER (
            ORDER BY ts DESC, device_id, metric, pattern, trigger_value, alert_id, site, severity,
                threshold, consecutive_count, window_mean
        ) AS age,
        translate(severity, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS level
    FROM (FROM alert_log UNION ALL FROM detect_alerts)
), stored AS (
    SELECT 'history' AS store, * FROM written
    UNION ALL
    SELECT 'bounded', * FROM written WHERE age <= 2000
)
SELECT
    store, request_id, (row_number() OVER page)::INT AS position,
    stored.* EXCLUDE (store, age, level)
FROM asked JOIN stored
    ON (any_device OR asked.device_id = stored.device_id)
    AND (any_severity OR asked.level = stored.level)
WINDOW page AS (PARTITION BY store, request_id ORDER BY age)
QUALIFY row_number() OVER page <= least(greatest(coalesce(max_rows, 50), 1), 500)
