"""Join helpers that check table size before broadcasting and mitigate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from millwatch.workspace import materialize

# Keys are broadcast as 64-bit hashes, so this caps the broadcast at a few dozen megabytes.
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast. Assumes a flat schema."""
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(_BYTES_PER_FIELD * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it passes `is_broadcastable`."""
    materialized = materialize(df)
    return broadcast(materialized) if is_broadcastable(materialized) else materialized


def prefilter(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``lookup``, using a broadcast semi join to avoid a shuffle.

    This is only an optimization ahead of an exact join: hash collisions can cause false positives,
    and nothing is filtered if ``lookup`` has too many keys to broadcast.
    """
    key_hash = xxhash64(*join_keys)
    hashes = materialize(lookup.select(key_hash.alias("wanted_hash")).distinct())
    if hashes.count() > _MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(hashes), key_hash == col("wanted_hash"), "semi")


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``aggregates`` that were just grouped by the same ``join_keys``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    so the aggregates are rebalanced instead of reusing their existing partitioning.
    """
    return rows.join(aggregates.hint("rebalance"), list(join_keys), how)
