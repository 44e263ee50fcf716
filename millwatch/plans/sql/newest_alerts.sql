-- uses: ranked_alerts
FROM ranked_alerts WHERE position <= 50
