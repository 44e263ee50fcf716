"""Range joins and aggregations over time spans that avoid pairing every span with every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from millwatch.functions import moments
from millwatch.functions.numbers import floor_div
from millwatch.primitives.joins import prefilter


def summarize_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], span_ms: int
) -> DataFrame:
    """Add ``summary``: the moments of the group's values in each span, or null if there are none.

    Time is bucketed into blocks of ``span_ms``, so a span is a suffix of one block plus a prefix of
    the next, both read from running aggregates. Values are pre-aggregated per millisecond, which
    bounds the size of a block however dense its group is.

    Args:
        points: rows with ``keys``, ``ts`` and ``value``.
        spans: distinct rows with ``keys``, ``first_ts`` and ``last_ts``, both inclusive.
        keys: the grouping columns.
        span_ms: every span covers this many milliseconds, or one more.
    """
    start_block = floor_div(col("first_ts"), span_ms)
    endpoints = array(
        *(
            struct(
                block.alias("block"),
                lit(forwards).alias("forwards"),
                col(ts_col).alias("ts"),
            )
            for block, forwards, ts_col in [
                (start_block, False, "first_ts"),
                (start_block + 1, True, "last_ts"),
            ]
        )
    )
    probes = spans.select("*", inline(endpoints), lit(True).alias("is_probe"))
    partition_cols = [*keys, "block", "forwards"]
    points = points.withColumn("block", floor_div(col("ts"), span_ms))
    ts_summaries = (
        prefilter(points, probes, [*keys, "block"])
        .groupBy(*keys, "block", "ts")
        .agg(moments.summarize("value").alias("part"), lit(False).alias("is_probe"))
        .join(probes.select(*partition_cols).distinct(), [*keys, "block"])
    )
    sort_key = when(col("forwards"), col("ts")).otherwise(bitwise_not("ts"))
    running_window = Window.partitionBy(*partition_cols).orderBy(sort_key, "is_probe")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = ts_summaries.unionByName(probes, allowMissingColumns=True)
    return (
        moments.with_merged_summaries(timeline, "part", "part", running_window)
        .filter("is_probe")
        .groupBy(*spans.columns)
        .agg(moments.merge_summaries("part").alias("summary"))
    )


def join_within(points: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-join each point to its group's spans where ``start_ts`` <= ``ts`` < ``end_ts``.

    A span overlaps at most two buckets whose width is its length rounded up to a power of two.
    Points get a bucket join key for each width in use, so they are only compared with nearby spans.
    """

    def to_bucket(ts_col: str) -> Column:
        return call_function("shiftright", col(ts_col), col("scale"))

    length = greatest(col("end_ts").cast("double") - col("start_ts"), lit(1.0))
    scaled_spans = spans.filter(col("start_ts") < col("end_ts"))
    scaled_spans = scaled_spans.withColumn(
        "scale", least(ceil(log2(length)), lit(63)).cast("int")
    )
    keyed_points = (
        points.withColumn("scale", scaled_spans.agg(collect_set("scale")).scalar())
        .withColumn("scale", explode("scale"))
        .withColumn("cell", to_bucket("ts"))
    )
    return (
        scaled_spans.withColumn(
            "cell", explode(sequence(to_bucket("start_ts"), to_bucket("end_ts")))
        )
        .join(keyed_points, [*keys, "scale", "cell"])
        .filter((col("start_ts") <= col("ts")) & (col("ts") < col("end_ts")))
        .drop("scale", "cell")
    )
