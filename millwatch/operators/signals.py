"""Event-time signal processing: rollups, resampling, smoothing, alignment and compression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    first,
    lead,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_add,
    when,
    zeroifnull,
)

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON, ceil_div, floor_div
from millwatch.functions.times import MINUTE, SECOND, floor_to, has_lasted
from millwatch.operators.series import by_event_time
from millwatch.primitives import scans
from millwatch.primitives.recurrence import latch, with_linear_recurrence, with_state
from millwatch.primitives.slices import in_slices
from millwatch.schemas import CURRENT, SERIES_KEYS, TEMPERATURE, VIBRATION
from millwatch.settings import DEFAULT_SETTINGS

BUCKET_MILLIS = 10 * SECOND
SAMPLE_COLUMNS = ("seq", *SERIES_KEYS, "ts", "value")

_BOUNDARY_READING_TYPE = "STRUCT<ts: BIGINT, seq: BIGINT, value: DOUBLE>"
MINUTE_SUMMARIES_SCHEMA = (
    f"device_id STRING, metric STRING, minute_ts BIGINT, moments {moments.TYPE}, "
    f"first {_BOUNDARY_READING_TYPE}, last {_BOUNDARY_READING_TYPE}"
)


def bucket_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` per series and ten-second bucket."""
    bucket = floor_to(col("ts"), BUCKET_MILLIS).alias("bucket_ts")
    mean = moments.summarize("value")["mean"]
    return readings.groupBy(*SERIES_KEYS, bucket).agg(mean.alias("mean"))


def pivot_bucket_means(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot each device's bucket means to one column per metric, dropping incomplete buckets."""
    metric = col("metric")
    values = {
        f"value_{i}": when(metric == name, col("value"))
        for i, name in enumerate(metrics)
    }
    means = (
        moments.summarize(value)["mean"].alias(name)
        for value, name in zip(values, metrics)
    )
    return (
        readings.filter(metric.isin(*metrics))
        .withColumns(values)
        .groupBy("device_id", floor_to(col("ts"), BUCKET_MILLIS).alias("bucket_ts"))
        .agg(*means)
        .dropna()
    )


def summarize_by_minute(readings: DataFrame) -> DataFrame:
    """Build a mergeable summary per series and minute: moments and the first and last readings."""
    reading = struct("ts", "seq", "value")
    return readings.groupBy(
        *SERIES_KEYS, floor_to(col("ts"), MINUTE).alias("minute_ts")
    ).agg(
        moments.summarize("value").alias("moments"),
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
    )


def merge_minute_summaries(summaries: DataFrame) -> DataFrame:
    """Merge `summarize_by_minute` results from disjoint sets of readings by series and minute."""
    return summaries.groupBy(*SERIES_KEYS, "minute_ts").agg(
        moments.merge_summaries("moments").alias("moments"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def flatten_minute_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten the structs from `summarize_by_minute` into scalar columns."""
    statistics = moments.statistics("moments")
    boundary_values = {
        f"{name}_value": col(name)["value"] for name in ("first", "last")
    }
    return summaries.withColumns({**statistics, **boundary_values}).drop(
        "moments", "first", "last"
    )


def resample(
    readings: DataFrame,
    step_millis: int = 5 * SECOND,
    max_age_millis: int = DEFAULT_SETTINGS.dropout_millis,
) -> DataFrame:
    """Forward-fill each series onto a grid of multiples of ``step_millis``.

    Filling stops after ``max_age_millis`` or at the end of the series, so dropouts remain gaps.
    Only the last reading at or before each grid point is needed, so only that one is shuffled.
    """
    point, ts = col("point"), col("source.ts")
    next_point = lead(point).over(Window.partitionBy(*SERIES_KEYS).orderBy(point))
    expiry = floor_div(try_add(ts, lit(max_age_millis)), step_millis)
    last_point = least(coalesce(next_point - 1, floor_div(ts, step_millis)), expiry)
    return (
        readings.groupBy(*SERIES_KEYS, ceil_div(col("ts"), step_millis).alias("point"))
        .agg(F.max(struct("ts", "seq", "value")).alias("source"))
        .withColumn("last_point", last_point)
        .filter(point <= col("last_point"))
        .withColumn("point", explode(sequence(point, "last_point")))
        .select(
            *SERIES_KEYS,
            (point * step_millis).alias("grid_ts"),
            "source.value",
            (point * step_millis - ts).alias("age_millis"),
        )
    )


def smooth(readings: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Add ``smoothed``, an exponential moving average with smoothing factor ``alpha``."""
    # The recurrence tracks the average minus the value, which is exactly 0 for a constant series.
    series = by_event_time(readings.select(*SAMPLE_COLUMNS))
    series = series.scan(previous=scans.lag(col("value")))
    decrease = zeroifnull(col("previous") - col("value"))
    with_offset = with_linear_recurrence(
        series, "lag", lit(1 - alpha), (1 - alpha) * decrease
    )
    return with_offset.select(
        *SAMPLE_COLUMNS, (col("value") + col("lag")).alias("smoothed")
    )


def apply_deadband(
    readings: DataFrame,
    deadband: float = 0.05,
    heartbeat_millis: int = DEFAULT_SETTINGS.dropout_millis,
) -> DataFrame:
    """Retain readings outside the relative ``deadband`` around the last retained value.

    A reading is also retained after ``heartbeat_millis``, so a steady series is not mistaken for a
    dropout. ``covers`` is the number of input readings that each retained reading represents.
    """

    def should_retain(
        state: list[np.ndarray], candidates: list[np.ndarray]
    ) -> np.ndarray:
        (_, retained_ts, retained_value), (_, ts, value) = state, candidates
        heartbeat_due = has_lasted(retained_ts, ts, heartbeat_millis)
        return heartbeat_due | (
            np.abs(value - retained_value) > deadband * np.abs(retained_value)
        )

    last_retained = latch("seq: BIGINT, ts: BIGINT, value: DOUBLE", should_retain)
    return (
        with_state(by_event_time(readings.select(*SAMPLE_COLUMNS)), last_retained)
        .select(*SERIES_KEYS, "state.*")
        .groupBy("seq", *SERIES_KEYS, "ts")
        .agg(first("value").alias("value"), count("*").alias("covers"))
    )


def align(
    readings: DataFrame,
    metric: str = TEMPERATURE,
    other_metrics: Sequence[str] = (CURRENT, VIBRATION),
    max_age_millis: int = DEFAULT_SETTINGS.dropout_millis,
) -> DataFrame:
    """As-of join each reading of ``metric`` to the device's latest values of ``other_metrics``.

    The join runs as one ordered pass per device. Values older than ``max_age_millis`` become null.
    """
    timeline = readings.filter(col("metric").isin(metric, *other_metrics))
    timeline = timeline.withColumn("is_subject", col("metric") == metric)
    latest_scans = {
        name: scans.running_last(when(col("metric") == name, struct("ts", "value")))
        for name in other_metrics
    }
    fresh_values = (
        when(col(name)["ts"] >= col("ts") - max_age_millis, col(name)["value"]).alias(
            name
        )
        for name in other_metrics
    )
    return (
        in_slices(timeline, ["device_id"], ["ts", "is_subject", "seq"])
        .scan(**latest_scans)
        .rows.filter("is_subject")
        .select("seq", "device_id", "ts", col("value").alias(metric), *fresh_values)
    )


def compute_correlations(readings: DataFrame, min_buckets: int = 10) -> DataFrame:
    """Compute the Pearson correlation of bucket means for each pair of a device's metrics.

    The correlation is null if either metric is constant. Joining means instead of raw readings
    keeps the cost per device and bucket proportional to the metric pairs at any sampling rate.
    """
    means = (
        bucket_means(readings)
        .withColumn("buckets", count("*").over(Window.partitionBy(*SERIES_KEYS)))
        .filter(col("buckets") >= min_buckets)
        .drop("buckets")
    )
    left, right = (
        means.withColumnsRenamed({"metric": f"metric_{side}", "mean": side})
        for side in "ab"
    )
    std_dev_a = stddev_pop("a")
    std_dev_b = stddev_pop("b")
    both_vary = (std_dev_a > EPSILON) & (std_dev_b > EPSILON)
    return (
        left.join(right, ["device_id", "bucket_ts"])
        .filter(col("metric_a") < col("metric_b"))
        .groupBy("device_id", "metric_a", "metric_b")
        .agg(
            count("*").alias("buckets"),
            when(both_vary, covar_pop("a", "b") / (std_dev_a * std_dev_b)).alias(
                "correlation"
            ),
        )
        .filter(col("buckets") >= min_buckets)
    )
