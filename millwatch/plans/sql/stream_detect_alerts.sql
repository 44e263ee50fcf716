-- uses: reading_alerts
FROM reading_alerts
