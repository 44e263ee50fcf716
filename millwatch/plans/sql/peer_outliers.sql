-- uses: normalize_readings
WITH means AS (
    SELECT site, metric, ts // 60000 * 60000 AS minute_ts, device_id, avg(value) AS mean
    FROM normalize_readings
    GROUP BY ALL
), norms AS (
    SELECT
        site, metric, minute_ts,
        count(*) AS peers, median(mean) AS peer_median, mad(mean) AS peer_mad
    FROM means
    GROUP BY ALL
)
SELECT *, (mean - peer_median) / peer_mad AS score
FROM means JOIN norms USING (site, metric, minute_ts)
WHERE peers >= 5 AND peer_mad > 1e-9 AND abs(score) > 4
