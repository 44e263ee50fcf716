-- uses: firings_in_both_orders
SELECT seq, pattern, device_id, metric, ts, value, ordering AS fires_in
FROM firings_in_both_orders
QUALIFY count(*) OVER (PARTITION BY seq, pattern) = 1
