-- uses: ranked_alerts
SELECT * REPLACE ((row_number() OVER newest)::INT AS position)
FROM ranked_alerts
WINDOW newest AS (PARTITION BY device_id ORDER BY ranked_alerts.position)
QUALIFY row_number() OVER newest <= 50
