-- uses: canonical_alerts
WITH sweeps AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap
    FROM (SELECT DISTINCT device_id, ts FROM canonical_alerts WHERE pattern = 'DROPOUT')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 15000) OVER (PARTITION BY device_id ORDER BY ts) AS outage
    FROM sweeps
)
SELECT device_id, min(ts) AS start_ts, max(ts)::HUGEINT + 10000 AS end_ts
FROM numbered
GROUP BY device_id, outage
