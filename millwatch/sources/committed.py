"""Parquet tables with idempotent writes, so failed jobs can retry without creating duplicates.

Each write is a numbered *commit*: it is staged in a hidden directory, which is renamed to
``commit=<n>`` once complete. Readers never see a partial write, and repeating a commit ID is a
no-op, so a job that derives its IDs from its micro-batch or progress is exactly-once. Like
streaming checkpoints, this requires an atomic rename and a single writer per table.

A run deletes only the superseded commits that it wrote itself, never those of earlier runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from millwatch.primitives.joins import broadcast_if_small
from millwatch.sources.folders import Folder
from millwatch.sources.tables import empty_table

COMMIT_COLUMN = "commit"
_METADATA_FILE = "_note.json"


class _CommitLog:
    """A directory of commits, each with optional metadata such as the writer's progress."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._write_options = dict(write_options or {})

    def commits(self) -> list[int]:
        """Return the commit IDs in ascending order."""
        return sorted(map(int, self._folder.values_of(COMMIT_COLUMN)))

    def last_commit(self) -> int | None:
        """Return the highest commit ID, or None for an empty table."""
        return max(self.commits(), default=None)

    def next_commit(self) -> int:
        """Return the next unused commit ID, for writers that do not assign their own."""
        return max(self.commits(), default=-1) + 1

    def note(self) -> dict:
        """Return the metadata of the latest commit."""
        return self.note_of(self.last_commit())

    def note_of(self, commit_id: int | None) -> dict:
        """Return the metadata of the given commit, or an empty dict if there is none."""
        metadata_path = f"{COMMIT_COLUMN}={commit_id}/{_METADATA_FILE}"
        return (
            json.loads(self._folder.read_text(metadata_path))
            if self._folder.has(metadata_path)
            else {}
        )

    def discard(self, commit_ids: Sequence[int]) -> None:
        """Delete the given superseded commits, skipping any that this run did not write."""
        for commit_id in commit_ids:
            self._folder.discard(f"{COMMIT_COLUMN}={commit_id}")

    def _commit(self, rows: DataFrame, commit_id: int, metadata: dict | None) -> None:
        if self._folder.has(f"{COMMIT_COLUMN}={commit_id}"):
            return
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        writer = rows.write.options(**self._write_options)
        writer.parquet(self._folder / staging_dir, partitionBy=self._partition_by)
        if metadata:
            self._folder.write_text(
                f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
        self._folder.publish(staging_dir, f"{COMMIT_COLUMN}={commit_id}")

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` column."""
        schema = f"{self._schema}, {COMMIT_COLUMN} BIGINT"
        if not commit_ids:
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        rows = reader.parquet(
            *(self._folder / f"{COMMIT_COLUMN}={commit_id}" for commit_id in commit_ids)
        )
        return rows.select(*StructType.fromDDL(schema).names)


class AppendTable(_CommitLog):
    """An append-only table, read as the union of its commits."""

    def append(
        self, rows: DataFrame, commit_id: int, metadata: dict | None = None
    ) -> None:
        """Append ``rows``, unless ``commit_id`` is already committed."""
        self._commit(rows, commit_id, metadata)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_commits(self.commits()).drop(COMMIT_COLUMN)


class SnapshotTable(_CommitLog):
    """A table in which each commit is a full snapshot.

    A snapshot is deleted only once a few newer ones exist, which gives readers time to finish.
    """

    _KEPT = 3

    def replace(
        self, rows: DataFrame, commit_id: int, metadata: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows``, unless ``commit_id`` is already committed."""
        self._commit(rows, commit_id, metadata)
        self.discard(self.commits()[: -self._KEPT])

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_commits(self.commits()[-1:]).drop(COMMIT_COLUMN)


class UpsertTable:
    """A merge-on-read table in which a commit replaces all rows for the keys it contains.

    A commit writes only its own rows, and readers take each key from the latest commit that has
    it. Periodically a commit compacts the table into a new base snapshot, which keeps reads cheap.
    A key is deleted by a tombstone: a row for which the SQL condition ``is_live`` is false.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 20,
        is_live: str = "true",
    ) -> None:
        self._base = SnapshotTable(spark, f"{path}/base", schema)
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._key = list(key)
        self._max_changes = max_changes
        self._is_live = is_live

    def last_commit(self) -> int | None:
        """Return the highest commit ID, or None for an empty table."""
        return max(self._base.commits() + self._changes.commits(), default=None)

    def has_reached(self, commit_id: int) -> bool:
        """Return whether ``commit_id`` or a higher ID has been committed."""
        last_id = self.last_commit()
        return last_id is not None and last_id >= commit_id

    def note(self) -> dict:
        """Return the metadata of the latest commit."""
        _, change_ids = self._live_commits()
        return (self._changes if change_ids else self._base).note()

    def upsert(
        self, rows: DataFrame, commit_id: int, metadata: dict | None = None
    ) -> None:
        """Upsert ``rows`` by key, unless ``commit_id`` or a higher ID is already committed."""
        if self.has_reached(commit_id):
            return
        base_ids, change_ids = self._live_commits()
        if not base_ids:
            self._base.replace(rows, commit_id, metadata)
        elif len(change_ids) < self._max_changes:
            self._changes.append(rows, commit_id, metadata)
        else:
            updates = rows.withColumn(COMMIT_COLUMN, lit(commit_id))
            versions = self._versions(base_ids, change_ids).unionByName(updates)
            self._base.replace(self._newest(versions), commit_id, metadata)
            # Readers may still be using the changes just compacted, so delete only older ones.
            self._changes.discard(
                [
                    change_id
                    for change_id in self._changes.commits()
                    if change_id < base_ids[0]
                ]
            )

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the key are pushed down to the file scan."""
        base_ids, change_ids = self._live_commits()
        versions = self._versions(base_ids, change_ids)
        return self._newest(versions) if change_ids else versions.drop(COMMIT_COLUMN)

    def read_keys(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Read the current rows that match ``rows`` on the key, or on the key columns in ``by``.

        If the key set is small enough to broadcast, unmatched rows are not shuffled.
        """
        base_ids, change_ids = self._live_commits()
        if not base_ids:
            return self.read()
        keys = broadcast_if_small(rows.select(*(by or self._key)).distinct())
        return self._newest(
            self._versions(base_ids, change_ids).join(keys, keys.columns, "semi")
        )

    def _live_commits(self) -> tuple[list[int], list[int]]:
        base_ids = self._base.commits()[-1:]
        return base_ids, [
            change_id
            for change_id in self._changes.commits()
            if base_ids and change_id > base_ids[0]
        ]

    def _versions(self, base_ids: list[int], change_ids: list[int]) -> DataFrame:
        return self._base.read_commits(base_ids).unionByName(
            self._changes.read_commits(change_ids)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc(COMMIT_COLUMN))
        )
        latest = versions.withColumn(COMMIT_COLUMN, version_rank).filter(
            col(COMMIT_COLUMN) == 1
        )
        return latest.drop(COMMIT_COLUMN).filter(self._is_live)
