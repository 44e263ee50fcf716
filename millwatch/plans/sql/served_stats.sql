-- uses: scored_readings
SELECT
    seq, arrival_ts, device_id, site, metric,
    count::INT AS count,
    floor(100 * mean + 0.5) / 100 AS mean,
    floor(100 * min + 0.5) / 100 AS min,
    floor(100 * max + 0.5) / 100 AS max,
    floor(100 * std_dev + 0.5) / 100 AS std_dev,
    60000::BIGINT AS window_millis,
    ts AS last_seen_ts
FROM scored_readings
