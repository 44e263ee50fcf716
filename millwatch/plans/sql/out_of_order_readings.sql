-- uses: scored_readings
SELECT
    seq, device_id, metric, ts, value,
    clock - ts AS late_millis,
    clock - ts > 60000 AS beyond_window,
    count AS window_count,
    mean AS window_mean
FROM scored_readings
WHERE ts < clock
