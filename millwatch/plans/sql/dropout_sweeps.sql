-- uses: normalize_readings
WITH sweeps AS (
    SELECT unnest(generate_series(min(arrival_ts) // 10000 * 10000, max(arrival_ts), 10000))
        AS sweep
    FROM readings
), seen AS (
    SELECT device_id, metric, sweep, arg_max(site, seq) AS site, arg_max(ts, seq) AS last_ts
    FROM normalize_readings JOIN sweeps ON arrival_ts <= sweep
    GROUP BY ALL
)
SELECT
    concat_ws(':', device_id, 'DROPOUT', sweep) AS alert_id,
    device_id, site, metric, 'DROPOUT' AS pattern, 'CRITICAL' AS severity,
    0::DOUBLE AS trigger_value, 30000::DOUBLE AS threshold, 0 AS consecutive_count,
    0::DOUBLE AS window_mean, sweep AS ts
FROM seen
WHERE sweep - last_ts > 30000
