-- uses: reading_alerts dropout_sweeps
SELECT * EXCLUDE (seq) FROM reading_alerts
UNION ALL
FROM dropout_sweeps
