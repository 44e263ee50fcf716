SELECT
    site, (row_number() OVER noisiest)::INT AS position, device_id, alerts,
    alerts / sum(alerts) OVER (PARTITION BY site) AS share,
    sum(alerts) OVER noisiest / sum(alerts) OVER (PARTITION BY site) AS running_share
FROM (SELECT site, device_id, count(*) AS alerts FROM alert_log GROUP BY ALL)
WINDOW noisiest AS (PARTITION BY site ORDER BY alerts DESC, device_id)
QUALIFY position <= 5
