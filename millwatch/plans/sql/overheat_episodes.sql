-- uses: latest_reading scored_readings
SELECT
    min(seq) AS first_seq, device_id, metric,
    arg_min(ts, seq) AS start_ts,
    list(ts ORDER BY seq)[3] AS alert_ts,
    arg_max(ts, seq) AS end_ts,
    count(*) AS readings,
    max(value) AS peak,
    bool_or(seq IN (SELECT seq FROM latest_reading)) AS ongoing
FROM scored_readings
WHERE value > 100
GROUP BY device_id, metric, position - breach_run
HAVING count(*) >= 3
