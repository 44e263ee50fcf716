"""Persistent tables for alert history, readings and quarantined records."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, unix_date, when

from millwatch.functions.text import ascii_upper, is_blank_argument
from millwatch.functions.times import utc_date
from millwatch.operators import alert_feed
from millwatch.schemas import (
    ALERTS_SCHEMA,
    READINGS_SCHEMA,
    REJECTS_SCHEMA,
    SEVERITY_BY_PATTERN,
)
from millwatch.sources.committed import COMMIT_COLUMN
from millwatch.sources.dated import NULL_DATE_PARTITION, DatedTable

# Factor by which the number of date partitions to scan grows while a page is not full.
_SEARCH_EXPANSION_FACTOR = 4

DEFAULT_COMPACT_AFTER = 200

_log = logging.getLogger(__name__)


class AlertHistory(DatedTable):
    """Alerts from all jobs, partitioned by ``alert_date``, without deduplication or normalization.

    Each date is subpartitioned by normalized severity, and each file is sorted by device, then
    newest first. Bloom filters, dictionaries and page statistics let a device filter skip nearly
    all other devices' rows, and every row if the device is unknown.
    """

    NAME = "parquet"
    _WRITE_OPTIONS = {
        "parquet.bloom.filter.enabled#device_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # A Parquet page is the smallest unit that a device lookup has to decode.
        "parquet.page.row.count.limit": "1000",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        writer: str = "batch",
        schema: str = ALERTS_SCHEMA,
    ) -> None:
        super().__init__(spark, path, schema, "ts", "alert_date", writer)
        self._layout["severity_key"] = _severity_key(col("severity"))

    def add_missing(self, alerts: DataFrame) -> None:
        """Append the ``alerts`` not yet stored, comparing full rows and respecting duplicate counts.

        Reads only the date range covered by ``alerts``. The input is evaluated more than once.
        """
        day = unix_date(utc_date(col("ts")))
        stored_day = unix_date("alert_date")
        min_day, max_day = alerts.agg(F.min(day), F.max(day)).first()
        date_filter = stored_day.isNull() | stored_day.between(
            lit(min_day), lit(max_day)
        )
        self.append(
            alerts.exceptAll(self.read().filter(date_filter).select(*alerts.columns))
        )

    def compact(self, expire_before: int | None = None) -> None:
        """Compact small appends and delete alerts older than ``expire_before``."""
        self.merge(expire=None if expire_before is None else col("ts") < expire_before)

    def alerts_fired(self) -> int:
        """Return the total number of alerts appended, including expired ones."""
        alerts, metadata = self._stored(self._schema)
        return alerts.count() + metadata.expired

    def read_through(self, commit_id: int) -> DataFrame | None:
        """Read alerts, excluding this writer's commits after ``commit_id``.

        Returns None if any of those commits has already been compacted.
        """
        alerts, metadata = self._stored(self._schema)
        if metadata.writers.get(self._writer, commit_id) > commit_id:
            return None
        is_later_commit = (col("writer") == self._writer) & (
            col(COMMIT_COLUMN) > commit_id
        )
        return alerts.filter(~is_later_commit).select(*self._columns)

    def matching(
        self, device_id: str | None = None, severity: str | None = None
    ) -> DataFrame:
        """Read alerts by device and case-insensitive severity, pushing both filters down to the scan."""
        alerts, _ = self._stored(self._schema)
        if not is_blank_argument(severity):
            alerts = alerts.filter(col("severity_key") == _severity_key(lit(severity)))
        return alert_feed.matching(alerts, device_id, severity).select(
            *self._columns, "alert_date"
        )

    def page(
        self, device_id: str | None, severity: str | None, limit: int | None
    ) -> DataFrame:
        """Return the latest `matching` alerts, scanning older partitions only until the page is full."""
        alerts = self.matching(device_id, severity)
        alert_date = col("alert_date")
        partition_values = self._folder.values_of(
            "alert_date", under=f"writer=*/{COMMIT_COLUMN}=*"
        )
        dates = sorted(set(partition_values) - {NULL_DATE_PARTITION}, reverse=True)
        page_size = remaining = alert_feed.clamp_page_size(limit)
        # A null date means the timestamp is either above or below the supported date range.
        is_after_max_date = alert_date.isNull() & (col("ts") > 0)
        num_scanned = 0
        lookback = 1
        while lookback < len(dates):
            scan_filter = alert_date.between(
                dates[lookback - 1], dates[num_scanned]
            ) | is_after_max_date & lit(not num_scanned)
            remaining -= alerts.filter(scan_filter).limit(remaining).count()
            if not remaining:
                alerts = alerts.filter(
                    alert_date.isNull() | (alert_date >= dates[lookback - 1])
                )
                break
            num_scanned = lookback
            lookback = lookback * _SEARCH_EXPANSION_FACTOR
        return alert_feed.newest(alerts, page_size)

    def _arranged(self, df: DataFrame, is_merged: bool) -> DataFrame:
        sort_keys = [*self._layout, "device_id", desc("ts")]
        # Use range rather than hash partitioning to spread a skewed device over several files.
        # The source partition ID also splits rows that share a timestamp.
        return (
            df.withColumns({**self._layout, "origin": spark_partition_id()})
            .repartitionByRange(*sort_keys, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_keys)
        )


class StreamedHistory(AlertHistory):
    """Alert history for streaming writes, compacted after every ``merge_after`` appends.

    Superseded files are deleted only at the next compaction, so in-flight reads can finish.
    Readers therefore list at most twice that many appends, however long the stream runs.
    Compaction rewrites date partitions with new alerts, so a higher threshold reduces write
    amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        writer: str,
        schema: str = ALERTS_SCHEMA,
        merge_after: int = DEFAULT_COMPACT_AFTER,
    ) -> None:
        if merge_after < 1:
            raise ValueError("merge_after must be at least 1")
        super().__init__(spark, path, writer, schema)
        self._merge_after = merge_after
        self._retired: set[str] = set()

    def append(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Append a micro-batch, unless this writer has already committed ``commit_id``.

        Compaction runs only before a new batch, so it never includes one that may be replayed.
        """
        commits = self._part(self._writer).commits()
        uncompacted = {
            f"writer={self._writer}/{COMMIT_COLUMN}={commit}" for commit in commits
        } - self._retired
        if len(uncompacted) >= self._merge_after and commit_id not in commits:
            self._tend()
        super().append(df, commit_id)

    def _free_own_through(self, last_compacted: int | None) -> None:
        """Do nothing: compacted appends are retained until the next compaction."""

    def _tend(self) -> None:
        for name in self._retired:
            self._folder.discard(name)
        try:
            self._rewrite(lambda df: df, expire=None, every_date=False)
        except (OSError, Py4JJavaError, PySparkException):
            # Another job may have compacted concurrently. No data is lost, and alerting must continue.
            _log.exception(
                "merging %s failed; the next append tries again", self._folder.path
            )
        else:
            self._retired = set(self._superseded())


def open_readings_table(
    spark: SparkSession, path: str, writer: str = "batch"
) -> DatedTable:
    """Open the table of clean readings, partitioned by ``arrival_date``."""
    return DatedTable(
        spark, path, READINGS_SCHEMA, "arrival_ts", "arrival_date", writer
    )


def open_quarantine_table(
    spark: SparkSession, path: str, writer: str = "batch"
) -> DatedTable:
    """Open the table of rejected messages with reason and payload, partitioned by ``arrival_date``."""
    return DatedTable(spark, path, REJECTS_SCHEMA, "arrival_ts", "arrival_date", writer)


def open_invalid_readings_table(
    spark: SparkSession, path: str, writer: str = "batch"
) -> DatedTable:
    """Open the quarantine table for invalid raw readings and their rejection ``reason``."""
    schema = f"{READINGS_SCHEMA}, reason STRING"
    return DatedTable(spark, path, schema, "arrival_ts", "arrival_date", writer)


def _severity_key(severity: Column) -> Column:
    """Return the partition key: the uppercase severity if a rule emits it, otherwise OTHER."""
    normalized = ascii_upper(severity)
    return when(
        normalized.isin(*set(SEVERITY_BY_PATTERN.values())), normalized
    ).otherwise("OTHER")
