-- uses: device_stats
SELECT *, row_number() OVER (ORDER BY device_id, metric) AS position
FROM device_stats
WHERE site = 'foundry-0'
