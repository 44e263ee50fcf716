-- uses: canonical_alerts
WITH instants AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap
    FROM (SELECT DISTINCT device_id, ts FROM alert_log)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY device_id ORDER BY ts) AS incident
    FROM instants
)
SELECT
    device_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
    string_agg(DISTINCT pattern, ',' ORDER BY pattern) AS patterns,
    first(pattern ORDER BY ts, pattern) AS first_pattern
FROM canonical_alerts JOIN numbered USING (device_id, ts)
GROUP BY device_id, incident
