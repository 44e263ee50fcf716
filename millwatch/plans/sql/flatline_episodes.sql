-- uses: scored_readings
SELECT
    min(seq) AS first_seq, max(seq) AS last_seq, device_id, metric,
    arg_min(ts, seq) AS start_ts,
    arg_max(ts, seq) AS end_ts,
    count(*) AS readings,
    any_value(value) AS value,
    last(following ORDER BY seq) AS next_value
FROM (
    SELECT *, lead(value) OVER (PARTITION BY device_id, metric ORDER BY seq) AS following
    FROM scored_readings
)
GROUP BY device_id, metric, position - repeat_run
HAVING count(*) >= 11
