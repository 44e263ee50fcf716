-- uses: flawed_readings
WITH sorted AS (
    SELECT device_id, count(*) AS readings, list_sort(list(arrival_ts - ts)) AS delays
    FROM flawed_readings
    WHERE ts > 0
    GROUP BY device_id
)
SELECT
    device_id, readings,
    delays[1] AS min_delay,
    delays[(readings + 1) // 2] AS median_delay,
    delays[(95 * readings + 99) // 100] AS p95_delay,
    delays[-1] AS max_delay,
    median_delay > 30000 AS looks_silent
FROM sorted
