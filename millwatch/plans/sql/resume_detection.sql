-- uses: overheat_alerts flatline_alerts spike_alerts scored_readings
SELECT
    device_id, metric,
    max(seq) AS last_seq,
    arg_max(site, seq) AS site,
    arg_max(ts, seq) AS last_ts,
    arg_max(value, seq) AS last_value,
    arg_max(count, seq) AS window_count,
    arg_max(mean, seq) AS window_mean,
    arg_max(breach_run, seq) AS breach_run,
    arg_max(repeat_run, seq) AS repeat_run,
    count(*) AS readings,
    count(*) FILTER (seq IN (SELECT seq FROM overheat_alerts)) AS overheats,
    count(*) FILTER (seq IN (SELECT seq FROM flatline_alerts)) AS flatlines,
    count(*) FILTER (seq IN (SELECT seq FROM spike_alerts)) AS spikes
FROM scored_readings
GROUP BY ALL
