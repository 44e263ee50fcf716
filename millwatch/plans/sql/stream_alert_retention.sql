-- uses: alert_retention
SELECT * FROM alert_retention
