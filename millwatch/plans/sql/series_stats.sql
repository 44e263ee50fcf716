-- uses: device_stats
FROM device_stats WHERE device_id = 'turbine-0' AND metric = 'temperature_c'
