-- uses: stored_outages
WITH outages AS (
    SELECT *, start_ts - lag(end_ts) OVER (PARTITION BY device_id ORDER BY start_ts) AS up_before
    FROM stored_outages
)
SELECT
    device_id,
    count(start_ts) AS outages,
    coalesce(sum(end_ts - start_ts), 0)::BIGINT AS down_millis,
    avg(end_ts - start_ts) AS mean_recovery_millis,
    avg(up_before) AS mean_between_millis
FROM (SELECT DISTINCT device_id FROM alert_log) LEFT JOIN outages USING (device_id)
GROUP BY device_id
