-- uses: scored_readings
SELECT seq, device_id, metric, ts, value, count, mean, std_dev FROM scored_readings
