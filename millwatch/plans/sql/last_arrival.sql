SELECT max(arrival_ts) FROM readings
