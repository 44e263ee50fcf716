-- uses: last_arrival normalize_readings
SELECT
    device_id, metric,
    arrival_ts AS start_ts,
    lead(arrival_ts) OVER series AS end_ts,
    site,
    coalesce(lead(arrival_ts) OVER series, (FROM last_arrival)) - arrival_ts AS silent_millis
FROM normalize_readings
WINDOW series AS (PARTITION BY device_id, metric ORDER BY arrival_ts, seq)
