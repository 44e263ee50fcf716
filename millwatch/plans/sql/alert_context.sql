-- uses: overheat_alerts normalize_readings
SELECT
    alert.seq AS alert_seq, near.metric, alert.device_id, alert.ts AS alert_ts,
    count(*) FILTER (near.ts <= alert.ts) AS count_before,
    avg(value) FILTER (near.ts <= alert.ts) AS mean_before,
    count(*) FILTER (near.ts > alert.ts) AS count_after,
    avg(value) FILTER (near.ts > alert.ts) AS mean_after,
    max(value) AS peak
FROM overheat_alerts AS alert JOIN normalize_readings AS near USING (device_id)
WHERE abs(near.ts - alert.ts) <= 60000
GROUP BY ALL
