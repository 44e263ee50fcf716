-- uses: normalize_readings
SELECT *, count(*) OVER same_sample AS copies
FROM normalize_readings
WINDOW same_sample AS (PARTITION BY device_id, metric, ts, value + 0)
QUALIFY seq = min(seq) OVER same_sample
