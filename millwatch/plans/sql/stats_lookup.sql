-- uses: normalize_readings served_stats
WITH answered AS (
    SELECT request_id, request_ts, max(seq) AS seq
    FROM stats_requests AS asked
    JOIN normalize_readings AS heard
        ON heard.device_id = asked.device_id
        AND heard.metric = coalesce(asked.metric, 'temperature_c')
        AND arrival_ts <= request_ts
    GROUP BY ALL
)
SELECT * EXCLUDE (request_ts, seq, arrival_ts), last_seen_ts < request_ts::HUGEINT - 30000 AS stale
FROM answered JOIN served_stats USING (seq)
