"""Collapse intervals of a series into single records: overheats, flatlines, outages and site history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import floor_div, is_identical
from millwatch.functions.times import MINUTE, Instant, to_instant
from millwatch.operators.series import (
    ARRIVAL_ORDER,
    by_arrival,
    repeats_previous,
    with_history,
    with_run_lengths,
)
from millwatch.primitives import scans
from millwatch.primitives.slices import SkewProfile
from millwatch.primitives.spans import summarize_spans
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, LONG_MAX, DetectorSettings
from millwatch.workspace import materialize


def find_overheat_episodes(
    readings: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the full run for each OVERHEAT alert: start, alert and end times, length and peak."""
    run_length = col("breach_run")
    position = col("position")
    return (
        _find_breaches(readings, settings, series_length=scans.group_size())
        .groupBy(*SERIES_KEYS, (position - run_length).alias("before_run"))
        .agg(
            F.min("seq").alias("first_seq"),
            min_by("ts", run_length).alias("start_ts"),
            F.max(when(run_length == settings.overheat_consecutive, col("ts"))).alias(
                "alert_ts"
            ),
            max_by("ts", run_length).alias("end_ts"),
            count("*").alias("readings"),
            F.max("value").alias("peak"),
            bool_or(position == col("series_length")).alias("ongoing"),
        )
        .filter(col("readings") >= settings.overheat_consecutive)
        .select(
            "first_seq",
            *SERIES_KEYS,
            "start_ts",
            "alert_ts",
            "end_ts",
            "readings",
            "peak",
            "ongoing",
        )
    )


def summarize_overheat_context(
    readings: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    context_millis: int = MINUTE,
) -> DataFrame:
    """Summarize each of a device's metrics within ``context_millis`` of each of its OVERHEAT alerts.

    "Before" includes the alert timestamp. Readings are matched by event time, not arrival time.
    """
    alert_ts = col("alert_ts")
    side = col("side")
    summary = col("summary")
    alerts = materialize(
        _find_breaches(readings, settings)
        .filter(col("breach_run") == settings.overheat_consecutive)
        .select(col("seq").alias("alert_seq"), "device_id", col("ts").alias("alert_ts"))
    )
    bucket = floor_div(alert_ts, context_millis)
    alert_buckets = alerts.withColumn(
        "block", explode(sequence(bucket - 1, bucket + 1))
    )
    reading_buckets = readings.select(
        *SERIES_KEYS, floor_div(col("ts"), context_millis).alias("block")
    )
    end = least(alert_ts, lit(LONG_MAX - context_millis)) + context_millis
    sides = stack(
        lit(2),
        *(lit("before"), alert_ts - context_millis, alert_ts),
        *(lit("after"), try_add(alert_ts, lit(1)), end),
    )
    spans = materialize(
        alert_buckets.join(reading_buckets.distinct(), ["device_id", "block"])
        .select(*SERIES_KEYS, "alert_ts")
        .distinct()
        .select("*", sides.alias("side", "first_ts", "last_ts"))
    )
    side_aggs = [
        agg_expr
        for name in ("before", "after")
        for agg_expr in (
            zeroifnull(F.max(when(side == name, summary["count"]))).alias(
                f"count_{name}"
            ),
            F.max(when(side == name, summary["mean"])).alias(f"mean_{name}"),
        )
    ]
    context = (
        summarize_spans(readings, spans, SERIES_KEYS, context_millis)
        .filter(summary.isNotNull())
        .groupBy("metric", "device_id", "alert_ts")
        .agg(*side_aggs, F.max(summary["max"]).alias("peak"))
    )
    return alerts.join(context, ["device_id", "alert_ts"]).select(
        "alert_seq", *context.columns
    )


def find_flatline_episodes(
    readings: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the full run for each FLATLINE alert, with the value that ended it, if any."""
    value, start = col("value"), col("start")
    start_marker = when(
        ~repeats_previous().eqNullSafe(True), struct("seq", "ts", "position")
    )
    run_length = col("position") - start["position"] + 1
    return (
        with_history(by_arrival(readings), next_value=scans.lead(value))
        .scan(start=scans.running_last(start_marker))
        .rows.filter(run_length > settings.flatline_consecutive)
        .filter(~is_identical(value, col("next_value")).eqNullSafe(True))
        .select(
            start["seq"].alias("first_seq"),
            col("seq").alias("last_seq"),
            *SERIES_KEYS,
            start["ts"].alias("start_ts"),
            col("ts").alias("end_ts"),
            run_length.alias("readings"),
            "value",
            "next_value",
        )
    )


def build_site_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each series' site, with one versioned row per assignment."""
    skew_profile = SkewProfile.of(readings, SERIES_KEYS)
    site_changes = (
        skew_profile.cut(readings, ARRIVAL_ORDER)
        .scan(
            position=scans.row_number(),
            series_length=scans.group_size(),
            previous_site=scans.lag(col("site")),
        )
        .rows.filter(~col("site").eqNullSafe(col("previous_site")))
        .select(*SERIES_KEYS, "seq", "site", "arrival_ts", "position", "series_length")
    )
    versions = skew_profile.cut_derived(site_changes, ARRIVAL_ORDER).scan(
        version=scans.row_number(), next=scans.lead(struct("position", "arrival_ts"))
    )
    end = coalesce("next.position", col("series_length") + 1)
    return versions.rows.select(
        *SERIES_KEYS,
        "version",
        "site",
        (end - col("position")).alias("readings"),
        col("arrival_ts").alias("valid_from"),
        col("next.arrival_ts").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def find_outages(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per gap in arrival time longer than ``dropout_millis``.

    ``end_ts`` is null while the outage is ongoing.
    """
    return (
        _find_arrival_gaps(readings, now, settings.dropout_millis)
        .filter(col("silent_millis") > settings.dropout_millis)
        .select(*SERIES_KEYS, "start_ts", "end_ts", "site", "silent_millis")
    )


def compute_availability(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of time each series was not considered silent since its first reading."""
    overdue_millis = col("silent_millis") - settings.dropout_millis
    observed_millis = F.max(col("start_ts") + col("silent_millis")) - F.min("first_ts")
    downtime_ratio = zeroifnull(try_divide("down_millis", "observed_millis"))
    return (
        _find_arrival_gaps(readings, now, settings.dropout_millis)
        .groupBy(*SERIES_KEYS)
        .agg(
            observed_millis.alias("observed_millis"),
            count_if(overdue_millis > 0).alias("outages"),
            F.sum(greatest(overdue_millis, lit(0))).alias("down_millis"),
        )
        .withColumn("availability", 1 - downtime_ratio)
    )


def _find_breaches(
    readings: DataFrame, settings: DetectorSettings, **extra_scans: scans.Scan
) -> DataFrame:
    """Return readings above the overheat threshold, with their ``position`` and ``breach_run``."""
    numbered = by_arrival(readings).scan(position=scans.row_number(), **extra_scans)
    runs = with_run_lengths(
        numbered, breach_run=col("value") > settings.overheat_threshold
    )
    return runs.rows.filter(col("breach_run") > 0)


def _find_arrival_gaps(readings: DataFrame, now: Instant, timeout: int) -> DataFrame:
    """Return the gap after the last arrival in each time bucket of width ``timeout``.

    A gap longer than that cannot fit in one bucket, so readings are pre-aggregated before the shuffle.
    """
    buckets = readings.groupBy(
        *SERIES_KEYS, floor_div(col("arrival_ts"), timeout).alias("cell")
    ).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("start_ts"),
        max_by("site", struct("arrival_ts", "seq")).alias("site"),
    )
    gap_end = lead("first_ts").over(Window.partitionBy(*SERIES_KEYS).orderBy("cell"))
    gap_millis = coalesce("end_ts", to_instant(now)) - col("start_ts")
    return buckets.withColumn("end_ts", gap_end).withColumn("silent_millis", gap_millis)
