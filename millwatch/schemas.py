"""Table schemas and domain constants for the feed.

All timestamps are BIGINT epoch milliseconds (UTC), and all durations are in milliseconds.
``seq`` is the unique arrival sequence number, ``arrival_ts`` is the ingestion time on the
receiver's clock, and ``ts`` is the event time on the device's clock.
"""

# A series is one sensor of one machine. The key excludes the site because machines can move.
SERIES_KEYS = ("device_id", "metric")

TEMPERATURE = "temperature_c"
CURRENT = "current_a"
VIBRATION = "vibration_mm_s"

# Fault patterns and their alert severities.
OVERHEAT, FLATLINE, SPIKE, DROPOUT = PATTERNS = (
    "OVERHEAT",
    "FLATLINE",
    "SPIKE",
    "DROPOUT",
)
CRITICAL, WARNING = "CRITICAL", "WARNING"
SEVERITY_BY_PATTERN = {
    OVERHEAT: CRITICAL,
    FLATLINE: WARNING,
    SPIKE: WARNING,
    DROPOUT: CRITICAL,
}

MESSAGES_SCHEMA = "seq BIGINT, topic STRING, payload BINARY, arrival_ts BIGINT"

READINGS_SCHEMA = (
    "seq BIGINT, device_id STRING, site STRING, metric STRING, value DOUBLE, ts BIGINT, "
    "arrival_ts BIGINT"
)

REJECTS_SCHEMA = "seq BIGINT, topic STRING, arrival_ts BIGINT, payload_bytes INT, reason STRING, payload BINARY"

ALERTS_SCHEMA = (
    "alert_id STRING, device_id STRING, site STRING, metric STRING, pattern STRING, "
    "severity STRING, trigger_value DOUBLE, threshold DOUBLE, consecutive_count INT, "
    "window_mean DOUBLE, ts BIGINT"
)

DEVICE_STATS_SCHEMA = (
    "device_id STRING, site STRING, metric STRING, count BIGINT, mean DOUBLE, min DOUBLE, "
    "max DOUBLE, std_dev DOUBLE, window_millis BIGINT, last_seen_ts BIGINT, stale BOOLEAN"
)

# Statistics as served to clients, which use 32-bit counts.
SERVED_STATS_SCHEMA = DEVICE_STATS_SCHEMA.replace("count BIGINT", "count INT")

STATS_SNAPSHOTS_SCHEMA = f"snapshot_id BIGINT, polled_ts BIGINT, {SERVED_STATS_SCHEMA}"

STATS_REQUESTS_SCHEMA = (
    "request_id BIGINT, request_ts BIGINT, device_id STRING, metric STRING"
)

ALERT_REQUESTS_SCHEMA = "request_id BIGINT, request_ts BIGINT, device_id STRING, severity STRING, max_rows INT"

INSPECTIONS_SCHEMA = (
    "inspection_id BIGINT, device_id STRING, metric STRING, start_ts BIGINT, end_ts BIGINT, "
    "verdict STRING"
)

DETECTOR_CONFIGS_SCHEMA = (
    "config_id BIGINT, title STRING, window_millis BIGINT, overheat_threshold DOUBLE, "
    "overheat_consecutive INT, spike_std_devs DOUBLE, flatline_consecutive INT, "
    "dropout_millis BIGINT, dropout_sweep_millis BIGINT"
)

SUBSCRIPTIONS_SCHEMA = "subscription_id BIGINT, topic_filter STRING"


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema like those above."""
    return tuple(column.split()[0] for column in schema.split(","))


READING_COLUMNS = column_names(READINGS_SCHEMA)
ALERT_COLUMNS = column_names(ALERTS_SCHEMA)
DEVICE_STATS_COLUMNS = column_names(DEVICE_STATS_SCHEMA)
