SELECT (min(arrival_ts) + max(arrival_ts)) / 2 FROM readings
