-- uses: last_arrival normalize_readings
SELECT
    device_id, metric, seq, site, value, ts,
    (FROM last_arrival) - ts AS age_millis,
    (FROM last_arrival) - ts > 30000 AS stale
FROM normalize_readings
QUALIFY seq = max(seq) OVER (PARTITION BY device_id, metric)
