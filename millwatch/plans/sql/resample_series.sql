-- uses: normalize_readings
WITH candidates AS (
    SELECT
        *,
        max(ts) OVER (PARTITION BY device_id, metric) AS series_end,
        (ts::HUGEINT // 5000 + unnest(range(8))) * 5000 AS point
    FROM normalize_readings
)
SELECT device_id, metric, point::BIGINT AS grid_ts, value, (point - ts)::BIGINT AS age_millis
FROM candidates
WHERE point - ts BETWEEN 0 AND 30000 AND point <= series_end
QUALIFY row_number() OVER (PARTITION BY device_id, metric, point ORDER BY ts DESC, seq DESC) = 1
