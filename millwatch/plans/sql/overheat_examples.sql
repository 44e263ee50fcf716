-- uses: scored_readings normalize_readings halfway
SELECT seq, device_id, EXISTS (
    FROM scored_readings AS later
    WHERE later.device_id = example.device_id AND later.metric = example.metric AND breach_run = 3
        AND later.seq > example.seq AND later.arrival_ts <= example.arrival_ts + 30000
) AS overheats
FROM normalize_readings AS example
WHERE metric = 'temperature_c' AND value <= 100 AND arrival_ts >= (FROM halfway)
