-- uses: scored_readings
SELECT seq, device_id, metric, ts, value, min, max FROM scored_readings
