-- uses: canonical_alerts alert_history
SELECT
    (3 - bit_count(grouping(alert_date, site, pattern)))::INT AS depth,
    alert_date, site, pattern,
    count(*) AS alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
    count(DISTINCT device_id) AS devices
FROM canonical_alerts JOIN (SELECT DISTINCT ts, alert_date FROM alert_history) USING (ts)
GROUP BY ROLLUP (alert_date, site, pattern)
