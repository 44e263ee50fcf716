-- uses: patterns detect_alerts
WITH checked AS (
    SELECT *, unnest((SELECT list(pattern) FROM patterns)) AS pattern
    FROM inspections
    WHERE verdict IS NOT NULL
)
SELECT
    verdict, pattern,
    count(*) AS inspections,
    count(*) FILTER (EXISTS (
        FROM detect_alerts AS alert
        WHERE alert.device_id = checked.device_id AND alert.metric = checked.metric
            AND alert.pattern = checked.pattern AND start_ts <= ts AND ts < end_ts
    )) AS flagged,
    flagged / count(*) AS flagged_share
FROM checked
GROUP BY verdict, pattern
