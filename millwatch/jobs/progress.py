"""Incremental load helpers for scheduled jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millwatch.workspace import materialize


class IncrementalLoad(NamedTuple):
    """New ``rows``, their maximum seq (None if empty), and the ``count`` per group in ``sizes``."""

    rows: DataFrame
    last_seq: int | None
    sizes: DataFrame


def get_incremental_load(
    df: DataFrame,
    after_seq: int | None,
    through_seq: int | None,
    per: Sequence[Column] = (),
) -> IncrementalLoad:
    """Select rows with ``after_seq < seq <= through_seq``, where None means unbounded.

    The bounds are pushed down to the scan, so files from earlier loads are skipped. A single pass
    computes the maximum seq and the row counts grouped by ``per``.
    """
    if after_seq is not None:
        df = df.filter(col("seq") > after_seq)
    if through_seq is not None:
        df = df.filter(col("seq") <= through_seq)
    stats_df = df.groupBy(*per).agg(
        count("*").alias("count"), F.max("seq").alias("seq")
    )
    if per:
        stats_df = materialize(stats_df)
    return IncrementalLoad(
        df, stats_df.agg(F.max("seq")).first()[0], stats_df.drop("seq")
    )


def get_seq_boundaries(df: DataFrame, num_ranges: int) -> list[int]:
    """Split seq into equal-width ranges and return the inclusive upper bounds, except the last."""
    min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
    return (
        []
        if min_seq is None
        else [
            min_seq + (max_seq - min_seq) * i // num_ranges
            for i in range(1, num_ranges)
        ]
    )
