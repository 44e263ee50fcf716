-- uses: firings_in_both_orders
SELECT
    concat_ws(':', device_id, pattern, ts) AS alert_id,
    device_id, site, metric, pattern, severity,
    floor(100 * value + 0.5) / 100 AS trigger_value,
    floor(100 * threshold + 0.5) / 100 AS threshold,
    consecutive_count,
    floor(100 * mean + 0.5) / 100 AS window_mean,
    ts, seq
FROM firings_in_both_orders
WHERE ordering = 'arrival'
