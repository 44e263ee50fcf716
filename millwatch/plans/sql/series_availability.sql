-- uses: silences
SELECT
    device_id, metric,
    sum(silent_millis)::BIGINT AS observed_millis,
    count(*) FILTER (silent_millis > 30000) AS outages,
    sum(greatest(silent_millis - 30000, 0))::BIGINT AS down_millis,
    if(observed_millis = 0, 1, 1 - down_millis / observed_millis) AS availability
FROM silences
GROUP BY device_id, metric
