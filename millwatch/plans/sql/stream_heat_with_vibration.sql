-- uses: normalize_readings
SELECT
    heat.seq AS heat_seq, shake.seq AS vibration_seq, device_id,
    heat.ts AS heat_ts, shake.ts AS vibration_ts,
    heat.value AS temperature_c, shake.value AS vibration_mm_s
FROM (FROM normalize_readings WHERE metric = 'temperature_c' AND value > 100) AS heat
JOIN (FROM normalize_readings WHERE metric = 'vibration_mm_s' AND value > 7) AS shake
    USING (device_id)
WHERE abs(heat.ts - shake.ts) <= 2000
