-- uses: bucket_means
SELECT
    device_id, a.metric AS metric_a, b.metric AS metric_b,
    count(*) AS buckets,
    if(least(stddev_pop(a.mean), stddev_pop(b.mean)) > 1e-9, corr(a.mean, b.mean), NULL)
        AS correlation
FROM bucket_means AS a JOIN bucket_means AS b USING (device_id, bucket_ts)
WHERE a.metric < b.metric
GROUP BY ALL
HAVING count(*) >= 10
