"""Trailing time-window statistics for every row, at a cost independent of the window length.

Spark re-aggregates a ``rangeBetween`` frame for every row, which is quadratic in the density of a
series. This module instead splits time into blocks of one window length. Each window is then a
suffix of one block plus a prefix of the next, and both are running aggregates (van Herk, 1992).
Nothing is subtracted, so the same plan gives exact min/max and moments without numerical drift.

Values that precede a slice are passed to it as *ticks*: pre-aggregated rows with a ``clock`` and
the moments (``part``) of all values at that clock. A window holds at most one tick per millisecond,
however dense the series is and even if its clock does not advance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    when,
)

from millwatch.functions import moments
from millwatch.functions.numbers import floor_div
from millwatch.primitives.lookup import SortedLookup
from millwatch.primitives.planning import with_computed
from millwatch.primitives.slices import SLICE_COLUMN, Slices
from millwatch.workspace import materialize


def with_trailing_window(
    series: Slices, window_millis: int, prior_ticks: DataFrame | None = None
) -> DataFrame:
    """Add a ``window`` column with the moments over each row's trailing ``window_millis``.

    Args:
        series: rows with a ``value``, and a ``clock`` that was scanned as a running maximum.
        window_millis: the window length; both bounds are inclusive.
        prior_ticks: ticks, including the key columns, that precede all rows of their group.
    """
    block_window = Window.partitionBy(*series.partition, "block")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_context = col("lent")
    df = series.rows.withColumn("block", floor_div(col("clock"), window_millis))
    df = moments.with_window_summary(
        df, "window", "value", block_window.orderBy(*series.order)
    )

    # Copy every row into the next block as a context row. In descending offset order, each of that
    # block's own rows is then preceded by exactly the context rows that are still in its window.
    df = df.withColumn("lent", explode(lit([False, True]))).withColumns(
        {
            "block": try_add("block", is_context.cast("long")),
            "offset": pmod("clock", lit(window_millis)),
        }
    )
    reverse_window = block_window.orderBy(desc("offset"), desc("lent"))
    ticks = _ticks_before_slices(series, window_millis, prior_ticks)
    if ticks is not None:
        df = df.unionByName(
            _ticks_to_context_rows(series, ticks, window_millis),
            allowMissingColumns=True,
        )
        df = df.withColumn(
            "tick_moments", last("tick_moments", True).over(reverse_window)
        )
    df = moments.with_window_summary(
        df, "older", "IF(lent, value, NULL)", reverse_window
    ).filter(~is_context)
    if ticks is not None:
        df = df.withColumn("older", moments.merge("tick_moments", "older"))
    df = with_computed(df, "window", moments.merge("older", "window"))
    return df.select(*series.rows.columns, "window").drop(SLICE_COLUMN)


def with_trailing_window_where(
    series: Slices, window_millis: int, condition: Column
) -> DataFrame:
    """Compute `with_trailing_window` only for rows matching ``condition``; faster if few match.

    Rows outside every matching row's window are pruned first, reusing the existing sort order. In a
    split series, each slice's last window is kept, as a match in a later slice may overlap it.
    """
    ordered_window = series.window()
    window_ends = [
        col("window_end"),
        expr("lead(window_end) IGNORE NULLS").over(ordered_window),
    ]
    if series.cuts:
        full_frame = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_ends.append(when(series.is_cut, F.max("clock").over(full_frame)))

    def prune_rows(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("window_end", when(condition, col("clock")))
            .withColumn("window_end", coalesce(*window_ends))
            .filter(col("clock") >= col("window_end") - window_millis)
            .drop("window_end")
        )

    return with_trailing_window(series.transform(prune_rows), window_millis).filter(
        condition
    )


def _ticks_to_context_rows(
    series: Slices, ticks: DataFrame, window_millis: int
) -> DataFrame:
    """Convert ticks to context rows.

    Each row aggregates its tick and all later ones, so a reverse scan only needs the last one seen.
    """
    reverse_window = Window.partitionBy(*series.partition).orderBy(desc("clock"))
    block = floor_div(col("clock"), window_millis)
    offset = pmod("clock", lit(window_millis))
    ticks = moments.with_merged_summaries(
        series.distribute(ticks), "tick_moments", "part", reverse_window
    )
    ticks = ticks.withColumn(
        "opens_block", ~lead(block).over(reverse_window).eqNullSafe(block)
    )
    # A block's ticks are in the window of all its rows, so also emit its first tick to that block.
    to_next_block = col("to_next")
    return (
        ticks.withColumn("to_next", explode(lit([False, True])))
        .filter(to_next_block | col("opens_block"))
        .select(
            *series.partition,
            try_add(block, to_next_block.cast("long")).alias("block"),
            when(to_next_block, offset).otherwise(window_millis).alias("offset"),
            lit(True).alias("lent"),
            "tick_moments",
        )
    )


def _ticks_before_slices(
    series: Slices, window_millis: int, prior_ticks: DataFrame | None
) -> DataFrame | None:
    """Return, for each slice, the preceding ticks that can fall within its windows."""
    if not series.cuts:
        return prior_ticks
    columns = [*series.partition, "clock", "part"]
    ticks = (
        series.rows.filter(series.is_cut)
        .groupBy(*series.partition, "clock")
        .agg(moments.summarize("value").alias("part"))
    )
    if prior_ticks is None:
        return _propagate_ticks(series, ticks, window_millis)
    null_sort_keys = {name: lit(None) for name in series.order}
    prior_ticks = series.with_slice(prior_ticks.withColumns(null_sort_keys)).select(
        *columns
    )
    ticks = ticks.unionByName(prior_ticks.filter(series.is_cut))
    return _propagate_ticks(series, ticks, window_millis).unionByName(prior_ticks)


def _propagate_ticks(series: Slices, ticks: DataFrame, window_millis: int) -> DataFrame:
    """Propagate each slice's ticks to the later slices whose windows contain them.

    A tick is sent individually only to the slice in which it expires. Intermediate slices, where it
    is in every window, receive one aggregate of all ticks with the same source and expiry slice.
    """
    keys = series.keys
    source_slice = col(SLICE_COLUMN)
    last_full_slice = col("kept_until")
    cutoff = F.max("clock").over(series.across()) - window_millis
    cutoff_lookup = SortedLookup.of(
        series.summaries["clock"].select(*keys, cutoff.alias("horizon"), SLICE_COLUMN),
        [*keys, "horizon", SLICE_COLUMN],
    )
    lookup_key = [*map(col, keys), col("clock"), lit(2**31 - 1)]
    floor_entry = col("last_to_keep")
    same_group = struct(*(floor_entry[key].alias(key) for key in keys)) == struct(*keys)
    target_slices = when(col("alone").isNotNull(), array(last_full_slice + 1)).when(
        last_full_slice > source_slice, sequence(source_slice + 1, last_full_slice)
    )
    return materialize(
        cutoff_lookup.with_rank(ticks, "rank", lookup_key)
        .transform(with_computed, "last_to_keep", cutoff_lookup.at_rank(col("rank")))
        .withColumn("kept_until", when(same_group, floor_entry[SLICE_COLUMN]))
        .withColumn(
            "alone",
            explode(when(last_full_slice >= source_slice, array("clock", lit(None)))),
        )
        .groupBy(*series.partition, "kept_until", "alone")
        .agg(
            F.max("clock").alias("clock"), moments.merge_summaries("part").alias("part")
        )
        .select(*keys, explode(target_slices).alias(SLICE_COLUMN), "clock", "part")
    )
