-- uses: detect_alerts
FROM detect_alerts
