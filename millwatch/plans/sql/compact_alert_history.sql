-- uses: alert_history
SELECT *, (SELECT count(*) FROM alert_log) AS alerts_fired
FROM alert_history
WHERE ts >= epoch_ms(TIMESTAMP '2025-03-04')
