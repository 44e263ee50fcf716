-- uses: normalize_readings
WITH heard AS (
    SELECT DISTINCT
        device_id, metric,
        arrival_ts // 60000 * 60000 AS minute_ts,
        min(arrival_ts) OVER (PARTITION BY device_id, metric) AS first_heard
    FROM normalize_readings
), minutes AS (
    SELECT
        minute_ts,
        count(*) AS reporting_keys,
        count(*) FILTER (first_heard >= minute_ts) AS new_keys
    FROM heard
    GROUP BY minute_ts
)
SELECT *, (sum(new_keys) OVER (ORDER BY minute_ts))::BIGINT AS active_keys FROM minutes
