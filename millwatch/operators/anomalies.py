"""Detection of trends, drift and peer outliers that a series' trailing minute cannot reveal."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON, is_finite
from millwatch.functions.times import MINUTE, SECOND, floor_to
from millwatch.operators.series import by_event_time
from millwatch.operators.signals import SAMPLE_COLUMNS, bucket_means
from millwatch.primitives import scans
from millwatch.primitives.groups import Key, collect_numeric_columns
from millwatch.primitives.quantiles import with_median_and_mad
from millwatch.primitives.recurrence import Recurrence, iter_growing_ranges, with_state
from millwatch.primitives.slices import SkewProfile
from millwatch.schemas import SERIES_KEYS, TEMPERATURE
from millwatch.settings import DEFAULT_SETTINGS
from millwatch.workspace import materialize

_SEGMENTS_SCHEMA = "device_id STRING, metric STRING, start_ts BIGINT, end_ts BIGINT, points BIGINT, mean DOUBLE"


def detect_peer_outliers(
    readings: DataFrame, min_peers: int = 5, min_score: float = 4.0
) -> DataFrame:
    """Find devices whose per-minute mean is an outlier for their site and metric.

    ``score`` is the distance from the peer median in median absolute deviations (MAD), a measure
    of spread that is robust to the outliers themselves.
    """
    group_keys = ["site", "metric", "minute_ts"]
    means = materialize(
        readings.withColumn("minute_ts", floor_to(col("ts"), MINUTE))
        .groupBy(*group_keys, "device_id")
        .agg(moments.summarize("value")["mean"].alias("mean"))
    )
    return (
        with_median_and_mad(
            means, SkewProfile.of(means, group_keys), "mean", unique="device_id"
        )
        .withColumnsRenamed(
            {"group_size": "peers", "median": "peer_median", "mad": "peer_mad"}
        )
        .withColumn("score", try_divide(col("mean") - col("peer_median"), "peer_mad"))
        .filter((col("peers") >= min_peers) & (col("peer_mad") > EPSILON))
        .filter(F.abs("score") > min_score)
        .select(*means.columns, "peers", "peer_median", "peer_mad", "score")
    )


def predict_limit_breaches(
    readings: DataFrame,
    limit: float = DEFAULT_SETTINGS.overheat_threshold,
    horizon_seconds: float = 300.0,
    min_timestamps: int = 5,
) -> DataFrame:
    """Find the minutes whose temperature trend would reach ``limit`` within ``horizon_seconds``.

    ``slope`` is the least-squares rise per second; ``level`` is the fitted value at minute end.
    """
    seconds_to_end = (pmod("ts", lit(MINUTE)) - MINUTE) / SECOND
    return (
        readings.filter(col("metric") == TEMPERATURE)
        .groupBy("device_id", floor_to(col("ts"), MINUTE).alias("minute_ts"))
        .agg(
            count_distinct("ts").alias("instants"),
            count("*").alias("readings"),
            regr_slope("value", seconds_to_end).alias("slope"),
            regr_intercept("value", seconds_to_end).alias("level"),
        )
        .withColumn("seconds_left", try_divide(limit - col("level"), "slope"))
        .filter((col("instants") >= min_timestamps) & (col("slope") > EPSILON))
        .filter((col("level") < limit) & (col("seconds_left") <= horizon_seconds))
        .drop("instants")
    )


def detect_drift(
    readings: DataFrame, slack: float = 1.0, limit: float = 10.0
) -> DataFrame:
    """Detect sustained level shifts in either direction with a two-sided CUSUM (Page, 1954).

    Each side accumulates z-scores in excess of ``slack``. A reading raises an alert when either
    sum exceeds ``limit``, after which both sums reset.
    """
    up = col("state.up")
    down = col("state.down")
    size = col("size")
    deviation = col("value") - col("total") / size
    # The second pass corrects the first's rounding error, so a constant series has zero variance.
    bias = col("deviations") / size
    std_dev = sqrt(greatest(col("squares") / size - bias * bias, lit(0.0)))
    has_variance = (std_dev > EPSILON) & is_finite(std_dev)
    z = when(has_variance, (deviation - bias) / std_dev).otherwise(0.0)
    series = (
        by_event_time(readings.select(*SAMPLE_COLUMNS))
        .scan(size=scans.group_size(), total=scans.group_sum(col("value")))
        .scan(
            deviations=scans.group_sum(deviation),
            squares=scans.group_sum(deviation * deviation),
        )
        .transform(lambda df: df.withColumn("z", z))
        .transform(lambda df: df.drop("size", "total", "deviations", "squares"))
    )
    cusum = Recurrence(
        ("z",), "up: DOUBLE, down: DOUBLE", partial(_compute_cusums, slack, limit)
    )
    return (
        with_state(series, cusum)
        .withColumn("direction", when(up > limit, "up").otherwise("down"))
        .withColumn("score", greatest(up, down))
        .filter(col("score") > limit)
        .select(*SAMPLE_COLUMNS, "direction", "score")
    )


def segment_series(readings: DataFrame, min_points: int = 3) -> DataFrame:
    """Split each series into constant-mean segments using binary segmentation.

    A segment is split at the change point that most reduces the squared error, provided the
    reduction exceeds the Schwarz (BIC) penalty. The search runs on ten-second means, which bounds
    a series to 8,640 points per day regardless of its sampling rate.
    """

    def segment_group(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        series = collect_numeric_columns(batches, ["bucket_ts", "mean"])
        time_order = np.argsort(series["bucket_ts"])
        timestamps = series["bucket_ts"][time_order]
        means = series["mean"][time_order]
        starts = _find_segment_starts(means, min_points)
        lengths = np.diff(starts, append=len(means))
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(value, len(starts))
                    for name, value in zip(SERIES_KEYS, key)
                },
                "start_ts": timestamps[starts],
                "end_ts": timestamps[starts + lengths - 1],
                "points": lengths,
                "mean": np.add.reduceat(means, starts) / lengths,
            }
        )

    return (
        bucket_means(readings)
        .groupBy(*SERIES_KEYS)
        .applyInArrow(segment_group, _SEGMENTS_SCHEMA)
    )


def _compute_cusums(
    slack: float, limit: float, entry: tuple | None, z: np.ndarray
) -> np.ndarray:
    """Compute both CUSUMs per reading: between alerts, a running sum minus its running minimum."""
    increments = np.array([z - slack, -z - slack])
    sums = np.empty((2, len(z)))
    state, offset = np.array(entry or (0.0, 0.0)), 0
    while offset < len(z):
        for window in iter_growing_ranges(offset, len(z)):
            initial_sums = np.zeros(2) if state.max() > limit else state
            totals = initial_sums[:, None] + increments[:, window].cumsum(axis=1)
            sums[:, window] = totals - np.minimum.accumulate(
                np.minimum(totals, 0), axis=1
            )
            alert_indices = np.flatnonzero(sums[:, window].max(axis=0) > limit)
            offset = (
                window.start + alert_indices[0] + 1
                if len(alert_indices)
                else window.stop
            )
            state = sums[:, offset - 1]
            if len(alert_indices):
                break
    return sums


def _find_segment_starts(values: np.ndarray, min_points: int) -> np.ndarray:
    variance = values.var()
    penalty = 2 * variance * np.log(len(values))
    starts = [0]
    pending = [(0, len(values))] if variance > 1e-12 else []
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        deviation_sums = np.cumsum(values[start:end] - values[start:end].mean())[
            left_sizes - 1
        ]
        gain = deviation_sums**2 * size / (left_sizes * (size - left_sizes))
        if gain.size and gain.max() > penalty:
            # Pick the earliest best split, with a tolerance so rounding error cannot break a tie.
            split = start + left_sizes[np.argmax(gain >= gain.max() * (1 - 1e-12))]
            starts.append(split)
            pending += [(start, split), (split, end)]
    return np.sort(starts)
