"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
)

from millwatch.workspace import as_work_table

# At eight bytes per value, this is a few dozen megabytes as a hash table.
MAX_BROADCAST_VALUES = 1_000_000

# `monotonically_increasing_id` uses this many low bits for the row number, below the partition ID.
_ROW_NUMBER_BITS = 33


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def get_column_type(rows: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return rows.select(name).dtypes[0][1]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived(
    rows: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add or replace the columns derived from it."""
    temp_col = unique_column_name(rows, "computed")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def filter_by_derived(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` by a ``condition`` on the columns that ``annotate`` derives from the text.

    Matching rows are returned unchanged.
    """
    annotated = annotate(docs.select(struct("*").alias("row"), "text"))
    # Use a generator because predicate pushdown would inline the derived expressions into a filter.
    return annotated.select(inline(when(condition, array("row"))))


def prepare_join_side(rows: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Materialise a narrow table for joining to a corpus, and broadcast it if it is small enough.

    A table with at most `MAX_BROADCAST_VALUES` values is broadcast to avoid shuffling the texts.
    A larger one uses a regular join, with the same result.
    """
    materialized = as_work_table(rows)
    n_values = materialized.agg(F.sum(lit(values_per_row))).first()[0] or 0
    return broadcast(materialized) if n_values <= MAX_BROADCAST_VALUES else materialized


def with_global_position(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add each row's zero-based ``position`` in a distributed sort of the whole table.

    Range partitions are sorted independently, so skew in the leading sort key is not a problem.
    Only the partition sizes, one row per partition, are processed in a single task.
    """
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = as_work_table(
        sorted_rows.withColumn("position", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("range", shiftright("position", _ROW_NUMBER_BITS))
    rows_before = F.sum("count").over(Window.orderBy("range")) - col("count")
    offset = rows_before - shiftleft("range", _ROW_NUMBER_BITS)
    partition_offsets = (
        indexed.groupBy("range").count().select("range", offset.alias("shift"))
    )
    joined = indexed.join(broadcast(partition_offsets), "range")
    return joined.withColumn("position", col("position") + col("shift")).drop(
        "range", "shift"
    )
