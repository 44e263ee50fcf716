-- uses: normalize_readings
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY device_id, metric ORDER BY ts) AS gap
    FROM (SELECT DISTINCT device_id, metric, ts FROM normalize_readings)
), periods AS (
    SELECT device_id, metric, count(*) AS samples, quantile_disc(gap, 0.5) AS period_millis
    FROM gaps
    GROUP BY ALL
    HAVING count(gap) >= 10
)
SELECT
    device_id, metric, samples, period_millis,
    sum(if(gap <= 30000, greatest(floor(gap / period_millis + 0.5) - 1, 0), 0))::BIGINT AS missing,
    missing / (missing + samples) AS loss_share
FROM periods JOIN gaps USING (device_id, metric)
GROUP BY device_id, metric, samples, period_millis
