-- uses: reading_alerts
SELECT * EXCLUDE (seq) FROM reading_alerts
