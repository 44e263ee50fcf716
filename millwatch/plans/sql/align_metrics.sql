-- uses: normalize_readings
WITH instants AS (
    SELECT device_id, metric, ts, arg_max(value, seq) AS value FROM normalize_readings GROUP BY ALL
)
SELECT
    seq, heat.device_id, heat.ts,
    heat.value AS temperature_c,
    if(heat.ts - draw.ts <= 30000, draw.value, NULL) AS current_a,
    if(heat.ts - shake.ts <= 30000, shake.value, NULL) AS vibration_mm_s
FROM (FROM normalize_readings WHERE metric = 'temperature_c') AS heat
ASOF LEFT JOIN (FROM instants WHERE metric = 'current_a') AS draw
    ON heat.device_id = draw.device_id AND heat.ts >= draw.ts
ASOF LEFT JOIN (FROM instants WHERE metric = 'vibration_mm_s') AS shake
    ON heat.device_id = shake.device_id AND heat.ts >= shake.ts
