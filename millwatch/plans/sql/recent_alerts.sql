-- uses: blank_text ranked_alerts
WITH asked AS (
    SELECT
        *,
        trim(coalesce(device_id, ''), (FROM blank_text)) = '' AS any_device,
        trim(coalesce(severity, ''), (FROM blank_text)) = '' AS any_severity,
        translate(severity, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS level
    FROM alert_requests
), stored AS (
    SELECT
        *, translate(severity, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS level
    FROM ranked_alerts
)
SELECT request_id, (row_number() OVER page)::INT AS position, stored.* EXCLUDE (position, level)
FROM asked JOIN stored ON ts <= request_ts
WHERE (any_device OR asked.device_id = stored.device_id)
    AND (any_severity OR asked.level = stored.level)
WINDOW page AS (PARTITION BY request_id ORDER BY stored.position)
QUALIFY row_number() OVER page <= least(greatest(coalesce(max_rows, 50), 1), 500)
