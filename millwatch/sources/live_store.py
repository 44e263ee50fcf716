"""Bounded store for the fleet's most recent alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwatch.operators.alert_feed import newest, get_recent_alerts
from millwatch.schemas import ALERT_COLUMNS, ALERTS_SCHEMA
from millwatch.sources.committed import SnapshotTable

DEFAULT_CAPACITY = 2000


class LiveAlerts:
    """Stores the latest ``capacity`` alerts (minimum 1) across all devices, plus a total count.

    Alerts are trimmed before writing, so no snapshot exceeds the capacity.
    """

    NAME = "bounded"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        capacity: int = DEFAULT_CAPACITY,
        writer: str = "batch",
    ) -> None:
        self._table = SnapshotTable(
            spark, path, f"position INT, {ALERTS_SCHEMA}, alerts_fired BIGINT"
        )
        self._capacity = max(capacity, 1)
        self._writer = writer

    def append(self, alerts: DataFrame, commit_id: int | None = None) -> None:
        """Append ``alerts``, unless this writer has already committed ``commit_id`` or a later one."""
        metadata = self._table.note()
        last_commits = metadata.get("reached", {})
        if commit_id is not None:
            if commit_id <= last_commits.get(self._writer, commit_id - 1):
                return
            last_commits[self._writer] = commit_id
        total_fired = metadata.get("alerts_fired", 0) + alerts.count()
        latest_alerts = newest(
            self.read().unionByName(alerts, allowMissingColumns=True), self._capacity
        )
        self._table.replace(
            latest_alerts.withColumn("alerts_fired", lit(total_fired).cast("long")),
            self._table.next_commit(),
            {"alerts_fired": total_fired, "reached": last_commits},
        )

    def last_commit(self) -> int | None:
        """Return this writer's last commit ID, or None if it has not recorded one."""
        return self._table.note().get("reached", {}).get(self._writer)

    def trim(self) -> None:
        """Trim a store written with a larger capacity to the current capacity."""
        self.append(self.read().select(*ALERT_COLUMNS).limit(0))

    def read(self) -> DataFrame:
        """Read the retained alerts with their ``position`` (newest first) and ``alerts_fired``."""
        return self._table.read()

    def read_through(self, commit_id: int) -> DataFrame | None:
        """Read the last snapshot before this writer passed ``commit_id``, or None if it has expired."""
        snapshot_ids = self._table.commits()
        for snapshot_id in range(max(snapshot_ids, default=-1), -1, -1):
            if not (metadata := self._table.note_of(snapshot_id)):
                return None
            if metadata["reached"].get(self._writer, commit_id) <= commit_id:
                return self._table.read_commits([snapshot_id]).select(*ALERT_COLUMNS)
        return self._table.read_commits([]).select(*ALERT_COLUMNS)

    def alerts_fired(self) -> int:
        """Return the total number of alerts appended, including evicted ones."""
        return self._table.note().get("alerts_fired", 0)

    def page(
        self, device_id: str | None, severity: str | None, limit: int | None
    ) -> DataFrame:
        """Return the latest retained alerts, optionally filtered by device and severity."""
        return get_recent_alerts(self.read(), device_id, severity, limit)
