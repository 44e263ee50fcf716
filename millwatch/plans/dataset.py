"""Table definitions and readers for a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from millwatch import schemas
from millwatch.operators import cleaning
from millwatch.sources.tables import read_table

TABLES = {
    "readings": schemas.READINGS_SCHEMA,
    "messages": schemas.MESSAGES_SCHEMA,
    "alert_log": schemas.ALERTS_SCHEMA,
    "stats_snapshots": schemas.STATS_SNAPSHOTS_SCHEMA,
    "stats_requests": schemas.STATS_REQUESTS_SCHEMA,
    "alert_requests": schemas.ALERT_REQUESTS_SCHEMA,
    "inspections": schemas.INSPECTIONS_SCHEMA,
    "detector_configs": schemas.DETECTOR_CONFIGS_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in `TABLES`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in `TABLES` and validate its schema."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


class ReadingsDataset:
    """Raw and cleaned views of the readings table in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.raw = table(spark, data_dir, "readings")

    @cached_property
    def clean(self) -> DataFrame:
        """The readings after cleaning."""
        return cleaning.normalize(self.raw)

    @cached_property
    def now(self) -> Column:
        """The latest arrival timestamp."""
        return cleaning.last_arrival(self.raw)

    @cached_property
    def halfway(self) -> int:
        """The train/test split timestamp: models train on earlier data and test on the rest."""
        return cleaning.halfway(self.raw)
