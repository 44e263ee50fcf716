-- uses: alert_incidents
SELECT * EXCLUDE (patterns, first_pattern) FROM alert_incidents
