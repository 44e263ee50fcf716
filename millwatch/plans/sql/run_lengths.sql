-- uses: scored_readings
SELECT seq, device_id, metric, value, breach_run, repeat_run FROM scored_readings
