-- uses: normalize_readings
WITH ordered AS (
    SELECT *, 'arrival' AS ordering, 0 AS sort_ts FROM normalize_readings
    UNION ALL
    SELECT *, 'event_time', ts FROM normalize_readings
), clocked AS (
    SELECT
        *,
        row_number() OVER series AS position,
        max(ts) OVER series AS clock,
        value::VARCHAR IS DISTINCT FROM lag(value::VARCHAR) OVER series AS changed
    FROM ordered
    WINDOW series AS (PARTITION BY ordering, device_id, metric ORDER BY sort_ts, seq)
), counted AS (
    SELECT
        *,
        position - coalesce(max(if(value <= 100, position, NULL)) OVER series, 0) AS breach_run,
        position - max(if(changed, position, NULL)) OVER series AS repeat_run,
        position + 1 - min(position) OVER (
            PARTITION BY ordering, device_id, metric ORDER BY clock RANGE 60000 PRECEDING
        ) AS count
    FROM clocked
    WINDOW series AS (PARTITION BY ordering, device_id, metric ORDER BY position)
)
SELECT
    *,
    avg(value) OVER held AS mean,
    min(value) OVER held AS min,
    max(value) OVER held AS max,
    stddev_pop(value) OVER held AS std_dev
FROM counted
WINDOW held AS (PARTITION BY ordering, device_id, metric ORDER BY position ROWS count - 1 PRECEDING)
