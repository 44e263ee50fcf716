"""Validation and cleaning of raw readings, the first step of every job that uses them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from millwatch.functions.numbers import is_finite
from millwatch.functions.text import or_default
from millwatch.schemas import READING_COLUMNS, SERIES_KEYS

# Default values for blank identifier columns.
DEFAULT_NAMES = {"device_id": "unknown", "site": "default", "metric": "value"}


def is_valid_reading() -> Column:
    """Return whether a raw reading passes validation: its value is finite or null."""
    return col("value").isNull() | is_finite(col("value"))


def cleaning_expressions() -> dict[str, Column]:
    """Return the cleaning expression for each column that can be blank or null."""
    identifiers = {
        name: or_default(col(name), default) for name, default in DEFAULT_NAMES.items()
    }
    return {
        **identifiers,
        "value": coalesce("value", lit(0.0)),
        "ts": when(col("ts") > 0, col("ts")).otherwise(col("arrival_ts")),
    }


def normalize(raw: DataFrame) -> DataFrame:
    """Clean a batch or streaming DataFrame of readings.

    Fills blank identifiers with defaults, null values with 0, and null or non-positive timestamps
    with the arrival time. Strings are not trimmed, and late and duplicate readings are kept. NaN
    and infinite values are dropped, since they would corrupt every window that contains them.
    """
    return (
        raw.filter(is_valid_reading())
        .withColumns(cleaning_expressions())
        .select(*READING_COLUMNS)
    )


def normalize_series(raw: DataFrame, device_id: str, metric: str) -> DataFrame:
    """Apply `normalize` to one series, filtering first to allow predicate pushdown."""
    for column, value in zip(SERIES_KEYS, (device_id, metric)):
        # A default also matches blank raw values, so it can only be filtered after cleaning.
        if value != DEFAULT_NAMES[column]:
            raw = raw.filter(col(column) == value)
    return normalize(raw).filter(
        (col("device_id") == device_id) & (col("metric") == metric)
    )


def get_invalid_readings(raw: DataFrame) -> DataFrame:
    """Return the raw readings that `normalize` drops, with a ``reason`` column."""
    return raw.filter(~is_valid_reading()).withColumn("reason", lit("non_finite"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first occurrence of each reading, with the occurrence count in ``copies``.

    Duplicates have the same series, timestamp and value, regardless of arrival time.
    """
    first_record = min_by(struct("seq", "site", "value", "arrival_ts"), "seq")
    return (
        readings.groupBy(*SERIES_KEYS, "ts", col("value").alias("level"))
        .agg(first_record.alias("first"), count("*").alias("copies"))
        .select("*", "first.*")
        .select(*READING_COLUMNS, "copies")
    )


def first_arrival(raw: DataFrame) -> Column:
    """Return the earliest arrival time as a scalar subquery."""
    return raw.agg(F.min("arrival_ts")).scalar()


def last_arrival(raw: DataFrame) -> Column:
    """Return the latest arrival time as a scalar subquery. Batch jobs use it as "now"."""
    return raw.agg(F.max("arrival_ts")).scalar()


def halfway(raw: DataFrame) -> int:
    """Return the train/test split point: the start of the second half of the arrival time range."""
    min_ts, max_ts = raw.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    return 0 if min_ts is None else (min_ts + max_ts + 1) // 2
