"""Sessionize alerts into operator-facing incidents, alert floods and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import floor_div
from millwatch.functions.times import MINUTE
from millwatch.operators.alert_reports import normalize_alerts
from millwatch.primitives.sessions import aggregate_by_cell, sessionize, with_session
from millwatch.schemas import CRITICAL, DROPOUT
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings

# Maximum gap between a device's consecutive alerts within a single incident.
INCIDENT_GAP_MILLIS = 5 * MINUTE

INCIDENTS_SCHEMA = "device_id STRING, start_ts BIGINT, end_ts BIGINT, alerts BIGINT, critical_alerts BIGINT"


def build_incidents(
    alerts: DataFrame, gap_millis: int = INCIDENT_GAP_MILLIS
) -> DataFrame:
    """Return one row per device and alert session, with its patterns and the first one to fire."""
    buckets = aggregate_by_cell(
        normalize_alerts(alerts),
        ["device_id", "pattern"],
        gap_millis,
        *_alert_count_aggs(),
    )
    return sessionize(
        buckets,
        ["device_id"],
        gap_millis,
        *_alert_sum_aggs(),
        array_join(sort_array(collect_set("pattern")), ",").alias("patterns"),
        F.min(struct("start_ts", "pattern"))["pattern"].alias("first_pattern"),
    )


def merge_incidents(
    existing: DataFrame, alerts: DataFrame, gap_millis: int = INCIDENT_GAP_MILLIS
) -> DataFrame:
    """Merge new alerts into the ``existing`` incidents. A late alert can combine two incidents."""
    buckets = aggregate_by_cell(
        normalize_alerts(alerts), ["device_id"], gap_millis, *_alert_count_aggs()
    ).drop("cell")
    return sessionize(
        existing.unionByName(buckets), ["device_id"], gap_millis, *_alert_sum_aggs()
    )


def detect_alert_floods(
    alerts: DataFrame, period_millis: int = 10 * MINUTE, max_alerts: int = 10
) -> DataFrame:
    """Find runs of consecutive periods in which a site raised more than ``max_alerts`` per period."""
    per_device = alerts.groupBy(
        "site", floor_div(col("ts"), period_millis).alias("period"), "device_id"
    ).agg(count("*").alias("alerts"))
    flood_periods = (
        per_device.groupBy("site", "period")
        .agg(F.sum("alerts").alias("period_alerts"))
        .filter(col("period_alerts") > max_alerts)
        .withColumn("start_ts", try_multiply("period", lit(period_millis)))
        .withColumn("end_ts", try_add("start_ts", lit(period_millis)))
    )
    return (
        per_device.join(
            with_session(flood_periods, ["site"], gap=0), ["site", "period"]
        )
        .groupBy("site", col("session").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("alerts").alias("alerts"),
            count_distinct("device_id").alias("devices"),
            F.max("period_alerts").alias("peak_alerts"),
        )
    )


def outage_gap_millis(settings: DetectorSettings) -> int:
    """Return the maximum gap between DROPOUT alerts from adjacent sweeps, allowing for late sweeps."""
    return settings.dropout_sweep_millis * 3 // 2


def compute_reliability(
    alerts: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each device's outage count, downtime, mean time to recovery and mean time between outages.

    An outage is a run of consecutive sweeps in which any of the device's sensors was silent. It
    ends at the following sweep.
    """
    gap_millis = outage_gap_millis(settings)
    sweep_millis = settings.dropout_sweep_millis
    # Non-DROPOUT alerts only keep the device in the output, so they share one null-timestamp bucket.
    sweep_ts = when(col("pattern") == DROPOUT, col("ts"))
    buckets = aggregate_by_cell(
        normalize_alerts(alerts).withColumn("ts", sweep_ts), ["device_id"], gap_millis
    )
    outage_count = count("start_ts")
    downtime = zeroifnull(F.sum(col("end_ts") - col("start_ts") + sweep_millis))
    uptime_between = (
        F.max("end_ts").cast("decimal(20)")
        - F.min("start_ts")
        + sweep_millis
        - downtime
    )
    return (
        sessionize(buckets, ["device_id"], gap_millis)
        .groupBy("device_id")
        .agg(
            outage_count.alias("outages"),
            downtime.alias("down_millis"),
            try_divide(downtime, outage_count).alias("mean_recovery_millis"),
            try_divide(uptime_between.cast("double"), outage_count - 1).alias(
                "mean_between_millis"
            ),
        )
    )


def _alert_count_aggs() -> list[Column]:
    critical_count = count_if(col("severity") == CRITICAL)
    return [count("*").alias("alerts"), critical_count.alias("critical_alerts")]


def _alert_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("alerts", "critical_alerts")]
