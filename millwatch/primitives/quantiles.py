"""Exact medians and ranks per group.

Spark's exact `percentile` keeps all distinct values of a group in one task's memory. These
functions sort each slice instead, so they can spill to disk and run in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millwatch.functions.numbers import floor_div
from millwatch.primitives import scans
from millwatch.primitives.slices import SLICE_COLUMN, SkewProfile, Slices


def with_median(slices: Slices, output_col: str) -> DataFrame:
    """Add ``group_size`` and the median of the first sort column as ``output_col``.

    For an even row count, the median is the mean of the two middle values.
    """
    value = col(slices.order[0])
    rank = col("rank")
    size = col("group_size")
    middle_values = slices.scan(
        rank=scans.row_number(), group_size=scans.group_size()
    ).scan(
        lower=scans.group_max(when(rank == floor_div(size + 1, 2), value)),
        upper=scans.group_max(when(rank == floor_div(size, 2) + 1, value)),
    )
    median = col("lower") / 2 + col("upper") / 2
    return middle_values.rows.withColumn(output_col, median).drop(
        "rank", "lower", "upper", SLICE_COLUMN
    )


def with_median_and_mad(
    rows: DataFrame, skew_profile: SkewProfile, value_col: str, unique: str
) -> DataFrame:
    """Add ``group_size``, ``median`` and ``mad`` (median absolute deviation) for ``value_col``.

    ``unique`` names a tiebreaker column, unique within a group, so equal values can span slices.
    """
    centred = with_median(skew_profile.cut(rows, [value_col, unique]), "median")
    centred = centred.withColumn("deviation", F.abs(col(value_col) - col("median")))
    return with_median(
        skew_profile.cut_derived(centred, ["deviation", unique]), "mad"
    ).drop("deviation")


def cumulative_histogram(
    rows: DataFrame, skew_profile: SkewProfile, value_col: str
) -> Slices:
    """Return each group's distinct values with ``copies``, ``last_rank`` and ``group_size``."""
    histogram = rows.groupBy(*skew_profile.keys, value_col).agg(
        count("*").alias("copies")
    )
    return skew_profile.cut_derived(histogram, [value_col]).scan(
        last_rank=scans.running_sum(col("copies")),
        group_size=scans.group_sum(col("copies")),
    )


def value_at_rank(value: Column, rank: Column) -> Column:
    """Return ``value`` on the `cumulative_histogram` row covering 1-based ``rank``, else null."""
    last_rank = col("last_rank")
    return when(rank.between(last_rank - col("copies") + 1, last_rank), value)
