-- uses: reading_alerts
FROM reading_alerts WHERE pattern = 'FLATLINE'
