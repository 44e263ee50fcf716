-- uses: patterns canonical_alerts
WITH pairs AS (
    SELECT earlier.pattern AS from_pattern, later.pattern AS to_pattern
    FROM patterns AS earlier JOIN patterns AS later ON earlier.pattern <> later.pattern
), leads AS (
    SELECT from_pattern, to_pattern, ts, (
        SELECT min(later.ts)
        FROM canonical_alerts AS later
        WHERE later.device_id = alert.device_id AND later.pattern = to_pattern
            AND later.ts > alert.ts
    )::HUGEINT - ts AS lead
    FROM pairs LEFT JOIN canonical_alerts AS alert ON pattern = from_pattern
)
SELECT
    from_pattern, to_pattern,
    count(ts) AS alerts,
    count(*) FILTER (lead <= 600000) AS followed,
    avg(lead) FILTER (lead <= 600000) AS mean_lead_millis
FROM leads
GROUP BY ALL
