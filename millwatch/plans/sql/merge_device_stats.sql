-- uses: device_stats last_arrival
WITH polled AS (
    SELECT * EXCLUDE (snapshot_id, polled_ts)
    FROM stats_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY device_id, metric ORDER BY polled_ts DESC, snapshot_id DESC
    ) = 1
)
SELECT *, 'updated' AS merge_action FROM device_stats SEMI JOIN polled USING (device_id, metric)
UNION ALL
SELECT *, 'inserted' FROM device_stats ANTI JOIN polled USING (device_id, metric)
UNION ALL
SELECT
    * EXCLUDE (stale),
    if(
        (FROM last_arrival) IS NULL,
        stale,
        last_seen_ts > 0 AND last_seen_ts < (FROM last_arrival) - 30000
    ),
    'kept'
FROM polled ANTI JOIN device_stats USING (device_id, metric)
