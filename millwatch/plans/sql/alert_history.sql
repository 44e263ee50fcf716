SELECT
    *,
    CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
        THEN DATE '1970-01-01' + floor(ts / 86400000)::INT
    END AS alert_date
FROM alert_log
