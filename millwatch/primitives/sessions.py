"""Sessionization: group events into maximal runs with at most a given gap between neighbours.

Events in the same time bucket (``cell``), one gap wide, always share a session, so they are
pre-aggregated before the shuffle. The window that links buckets then sees one row per key and
bucket, and its size depends on the time range rather than the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_subtract, when

from millwatch.functions.numbers import floor_div


def aggregate_by_cell(
    events: DataFrame, keys: Sequence[str], gap: int, *aggs: Column
) -> DataFrame:
    """Compute ``start_ts``, ``end_ts`` and ``aggs`` per key and ``ts`` bucket (``cell``)."""
    return events.groupBy(*keys, floor_div(col("ts"), gap).alias("cell")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggs
    )


def with_session(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session``, the session start time, to rows with ``start_ts`` and ``end_ts``.

    Intervals may overlap, so stored sessions can be merged with new buckets.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (try_subtract("start_ts", prev_max_end) <= gap).eqNullSafe(True)
    return intervals.withColumn(
        "session", when(~is_within_gap, col("start_ts"))
    ).withColumn("session", F.max("session").over(window))


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap: int, *aggs: Column
) -> DataFrame:
    """Merge intervals into one row per session with ``start_ts``, ``end_ts`` and ``aggs``."""
    return (
        with_session(intervals, keys, gap)
        .groupBy(*keys, "session")
        .agg(F.max("end_ts").alias("end_ts"), *aggs)
        .withColumnRenamed("session", "start_ts")
    )
