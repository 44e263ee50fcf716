WITH in_periods AS (
    SELECT site, device_id, ts - (ts % 600000 + 600000) % 600000 AS period FROM alert_log
), flooded AS (
    SELECT
        site, period,
        count(*) AS period_alerts,
        period // 600000 - row_number() OVER (PARTITION BY site ORDER BY period) AS flood
    FROM in_periods
    GROUP BY site, period
    HAVING count(*) > 10
)
SELECT
    site, min(period) AS start_ts, max(period) + 600000 AS end_ts,
    count(*) AS alerts, count(DISTINCT device_id) AS devices, max(period_alerts) AS peak_alerts
FROM flooded JOIN in_periods USING (site, period)
GROUP BY site, flood
