"""Helpers to build small DataFrames from literal rows and to override the hot-group threshold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millwatch.primitives.slices import MAX_GROUP_ROWS_KEY
from millwatch.schemas import (
    ALERTS_SCHEMA,
    OVERHEAT,
    READINGS_SCHEMA,
    SEVERITY_BY_PATTERN,
)
from tests.awkward import make_arrow_table


@contextmanager
def groups_cut_above(spark: SparkSession, rows: int) -> Iterator[None]:
    spark.conf.set(MAX_GROUP_ROWS_KEY, rows)
    try:
        yield
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_KEY)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def readings(spark: SparkSession, **samples_by_device: Iterable) -> DataFrame:
    """Build temperature readings in arrival order, from (value, ts) pairs or values 1 s apart."""
    rows = []
    for device, samples in samples_by_device.items():
        for i, sample in enumerate(samples, 1):
            value, ts = sample if isinstance(sample, tuple) else (sample, 1_000 * i)
            rows.append(
                (len(rows), device, "plant-a", "temperature_c", float(value), ts, ts)
            )
    return make_df(spark, rows, READINGS_SCHEMA)


def make_alert(device_id: str, ts: int, pattern: str = OVERHEAT, **overrides) -> tuple:
    """Build an alert row. Unspecified fields are derived from the pattern, or are empty or zero."""
    defaults = {"STRING": "", "DOUBLE": 0.0, "INT": 0, "BIGINT": 0}
    row = {
        name: defaults[dtype]
        for name, dtype in map(str.split, ALERTS_SCHEMA.split(","))
    }
    row.update(
        device_id=device_id,
        ts=ts,
        pattern=pattern,
        severity=SEVERITY_BY_PATTERN[pattern],
    )
    row.update(alert_id=f"{device_id}:{pattern}:{ts}", **overrides)
    return tuple(row.values())


def alerts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, ALERTS_SCHEMA)
