"""Shared utilities for the Spark ML models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, least, lit, rint, zeroifnull

from millwatch.workspace import materialize

SEED = 7
# Round features and scores to this many decimals to keep reruns reproducible. The low-order bits
# of a distributed floating-point sum depend on the order of summation.
DECIMALS = 6

_ROWS_PER_PARTITION = 250_000
_FEW_PARTITIONS = 8


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``. Null becomes 0 and NaN becomes ``limit``."""
    return least(greatest(zeroifnull(value), lit(-limit)), lit(limit))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the features into a vector of finite, rounded values."""
    values = (
        round_to_precision(clamp(feature.cast("double"), 1e9)) for feature in features
    )
    return array_to_vector(array(*values))


def round_to_precision(value: Column) -> Column:
    """Round ``value`` to `DECIMALS` decimal places."""
    return rint(value * 10**DECIMALS) / 10**DECIMALS


def prepare_training_set(
    examples: DataFrame, key_cols: Sequence[str]
) -> DataFrame | None:
    """Repartition and sort the examples by their unique key. Return None for empty input.

    Spark ML seeds its sampling per partition. The layout depends only on the keys and the row
    count, so training is reproducible on any cluster.
    """
    materialized = materialize(examples)
    count = materialized.count()
    if not count:
        return None
    n_partitions = max(
        count // _ROWS_PER_PARTITION, min(count // 1_000 + 1, _FEW_PARTITIONS)
    )
    return materialize(
        materialized.repartition(n_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )
    )


def save_and_reload(model: Model | None, path: str) -> Model | None:
    """Save a fitted model to a new ``path`` and reload it as a downstream job would."""
    if model is None:
        return None
    model.save(path)
    return type(model).load(path)
