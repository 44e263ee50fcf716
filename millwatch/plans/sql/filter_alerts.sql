FROM alert_log
WHERE device_id = 'turbine-0'
    AND translate(severity, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'CRITICAL'
