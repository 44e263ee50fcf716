-- uses: last_arrival served_stats
SELECT * EXCLUDE (seq, arrival_ts), (FROM last_arrival) - last_seen_ts > 30000 AS stale
FROM served_stats
QUALIFY seq = max(seq) OVER (PARTITION BY device_id, metric)
