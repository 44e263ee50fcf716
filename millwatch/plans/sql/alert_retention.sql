-- uses: ranked_alerts
SELECT *, (SELECT count(*) FROM alert_log) AS alerts_fired FROM ranked_alerts WHERE position <= 2000
