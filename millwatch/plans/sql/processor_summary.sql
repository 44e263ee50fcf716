-- uses: stream_counters
WITH seconds AS (SELECT greatest(max(arrival_ts) - min(arrival_ts), 1) / 1000 FROM readings)
SELECT
    processed,
    alerts_fired,
    floor(10 * (processed / (FROM seconds)) + 0.5) / 10 AS readings_per_second,
    active_keys,
    'parquet' AS sink,
    60000::BIGINT AS window_millis
FROM stream_counters
