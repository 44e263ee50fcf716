-- uses: normalize_readings
WITH moves AS (
    SELECT
        *,
        site IS DISTINCT FROM lag(site) OVER (PARTITION BY device_id, metric ORDER BY seq) AS moved
    FROM normalize_readings
), versioned AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY device_id, metric ORDER BY seq) AS version
    FROM moves
), stays AS (
    SELECT
        device_id, metric, version, site,
        count(*) AS readings, arg_min(arrival_ts, seq) AS valid_from
    FROM versioned
    GROUP BY ALL
)
SELECT
    *,
    lead(valid_from) OVER (PARTITION BY device_id, metric ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current
FROM stays
