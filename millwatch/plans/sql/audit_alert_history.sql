-- uses: patterns
WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY alert_log) AS copies,
        count(*) OVER (PARTITION BY alert_id) AS with_id
    FROM alert_log
), failures AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (pattern NOT IN (FROM patterns)) AS unknown_pattern,
        count(*) FILTER (
            pattern IN ('OVERHEAT', 'DROPOUT') AND severity <> 'CRITICAL'
            OR pattern IN ('SPIKE', 'FLATLINE') AND severity <> 'WARNING'
        ) AS wrong_severity,
        count(*) FILTER (alert_id <> concat_ws(':', device_id, pattern, ts)) AS wrong_id,
        count(*) FILTER (
            pattern IN ('OVERHEAT', 'SPIKE') AND trigger_value < threshold AND NOT isnan(threshold)
        ) AS below_threshold,
        count(*) FILTER (copies > 1) AS repeated_row,
        count(*) FILTER (with_id > copies) AS shared_id
    FROM counted
)
SELECT rule, checked, failed
FROM failures UNPIVOT (failed FOR rule IN (
    unknown_pattern, wrong_severity, wrong_id, below_threshold, repeated_row, shared_id
))
