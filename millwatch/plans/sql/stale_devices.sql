-- uses: device_stats
FROM device_stats WHERE stale
