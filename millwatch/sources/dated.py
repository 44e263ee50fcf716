"""Multi-writer Parquet tables, partitioned by UTC date.

A write is staged and then renamed to ``writer=<name>/commit=<id>``, where Spark's partition
discovery finds it. A compaction is another such write, with metadata listing what it supersedes.
Readers turn that metadata into a partition filter, so they see the table either before or after
the compaction, never both.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, from_json, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from millwatch.functions.times import utc_date
from millwatch.sources.committed import COMMIT_COLUMN, AppendTable
from millwatch.sources.folders import Folder
from millwatch.sources.sinks import micro_batch_id, file_sink, read_sink
from millwatch.sources.tables import empty_table

# Spark's partition value for rows with a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MERGES, _STREAMS = "merged", "_streams"


class CompactionMetadata(NamedTuple):
    """Metadata of the latest compaction.

    Attributes:
        writers: for each writer, the commit ID up to which (inclusive) its commits are superseded.
        dates: for each compacted date, the ID of the compaction that holds its current rows.
        expired: total number of rows expired by all compactions.
    """

    writers: dict[str, int]
    dates: dict[str, int]
    expired: int


class DatedTable:
    """A table of ``schema``, partitioned by ``date_col``, the UTC date of ``ts_col``."""

    _WRITE_OPTIONS: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ts_col: str,
        date_col: str,
        writer: str,
    ) -> None:
        if writer == _MERGES:
            raise ValueError(f"the writer name {_MERGES!r} is reserved for upkeep")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._date, self._writer = date_col, writer
        self._layout = {date_col: utc_date(col(ts_col))}

    def last_commit(self) -> int | None:
        """Return this writer's latest commit ID, or None if it has never committed."""
        commit_ids = self._part(
            self._writer
        ).last_commit(), self._replaced().writers.get(self._writer)
        return max(
            (commit_id for commit_id in commit_ids if commit_id is not None),
            default=None,
        )

    def append(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Append ``df`` atomically, unless this writer has already committed ``commit_id``.

        Also deletes any of this run's own commits that have since been compacted.
        """
        writer_table = self._part(self._writer)
        compacted_id = self._replaced().writers.get(self._writer)
        commit_id = self._next_commit() if commit_id is None else commit_id
        if compacted_id is None or commit_id > compacted_id:
            writer_table.append(
                self._arranged(df.select(*self._columns), is_merged=False), commit_id
            )
        self._free_own_through(compacted_id)

    def append_where(
        self, df: DataFrame, condition: Column, take_rest: Callable[[DataFrame], None]
    ) -> None:
        """Append the rows matching ``condition``, after ``take_rest`` has stored the others.

        A single partitioned write splits the rows, and the matching partition is renamed into
        place. Its files keep any extra columns of ``df``, which readers ignore.
        """
        writer_dir = Folder(self._spark, self._folder / f"writer={self._writer}")
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        commit_id = self._next_commit()
        partition_cols = {"ours": condition.eqNullSafe(True), **self._layout}
        matched_dir = f"{staging_dir}/ours=true"
        unmatched_dir = f"{staging_dir}/ours=false"
        with writer_dir.holding(
            staging_dir, df.withColumns(partition_cols), list(partition_cols)
        ):
            reader = self._spark.read.schema(df.schema)
            take_rest(
                reader.parquet(writer_dir / unmatched_dir)
                if writer_dir.has(unmatched_dir)
                else df.limit(0)
            )
            Folder(self._spark, writer_dir / matched_dir).create()
            writer_dir.publish(matched_dir, f"{COMMIT_COLUMN}={commit_id}")

    def sink(self, df: DataFrame, mergeable: bool = False) -> DataStreamWriter:
        """Build a streaming file sink for ``df`` in a directory dedicated to this writer.

        Only ``mergeable`` rows, which are tagged with their micro-batch ID, take part in `merge`.
        """
        commit_cols = {COMMIT_COLUMN: micro_batch_id()} if mergeable else {}
        df = df.select(*self._columns).withColumns(self._layout | commit_cols)
        return file_sink(df, self._folder / f"{_STREAMS}/{self._writer}", *self._layout)

    def streamed(self) -> DataFrame:
        """Read all rows committed by this writer's `sink`, whether or not they were compacted."""
        return read_sink(
            self._spark, self._folder / f"{_STREAMS}/{self._writer}", self._schema
        )

    def read(self) -> DataFrame:
        """Read the rows of all writers, including the date column."""
        return self.read_with_writer().drop("writer")

    def read_with_writer(self) -> DataFrame:
        """Like `read`, plus a ``writer`` column that names each row's writer until compaction."""
        return self._stored(self._schema)[0].select(
            *self._columns, self._date, "writer"
        )

    def merge(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        expire: Column | None = None,
        every_date: bool = False,
    ) -> None:
        """Compact each date partition that has new commits, applying ``transform`` to its rows.

        Rows matching ``expire`` are dropped. Other dates are untouched unless ``every_date`` is
        set. All stored columns are preserved, including those of other writers. Only one of two
        concurrent compactions takes effect, and reads planned beforehand must be re-planned.
        """
        self._rewrite(transform, expire, every_date)
        for name in self._superseded():
            self._folder.discard(name)

    def superseded(self) -> list[str]:
        """List the directories from earlier runs that are no longer read and are safe to delete."""
        return [self._folder / name for name in self._superseded()]

    def _rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        expire: Column | None,
        every_date: bool,
    ) -> None:
        schema = self._stored_schema()
        partition_date = self._date_name()
        writer = col("writer")
        stored_df, previous_metadata = self._stored(schema)
        stored_df = stored_df.filter(col(COMMIT_COLUMN).isNotNull())
        expire = lit(False) if expire is None else expire
        pending = (
            stored_df.filter((writer != _MERGES) | expire | lit(every_date))
            .groupBy(partition_date.alias("day"), writer)
            .agg(F.max(COMMIT_COLUMN).alias("last"), count_if(expire).alias("expired"))
            .orderBy("last")
            .collect()
        )
        if pending:
            commit_id = max(previous_metadata.dates.values(), default=-1) + 1
            dates = {row.day for row in pending}
            metadata = CompactionMetadata(
                previous_metadata.writers
                | {row.writer: row.last for row in pending if row.writer != _MERGES},
                previous_metadata.dates | dict.fromkeys(dates, commit_id),
                previous_metadata.expired + sum(row.expired for row in pending),
            )
            retained_df = stored_df.filter(
                partition_date.isin(*dates) & ~expire.eqNullSafe(True)
            )
            df = transform(retained_df.select(*StructType.fromDDL(schema).names))
            self._part(_MERGES).append(
                self._arranged(df, is_merged=True), commit_id, metadata._asdict()
            )

    def _free_own_through(self, compacted_id: int | None) -> None:
        if self._folder.is_ours(
            f"writer={self._writer}/{COMMIT_COLUMN}={compacted_id}"
        ):
            writer_table = self._part(self._writer)
            writer_table.discard(
                [
                    commit_id
                    for commit_id in writer_table.commits()
                    if commit_id <= compacted_id
                ]
            )

    def _arranged(self, df: DataFrame, is_merged: bool) -> DataFrame:
        df = df.withColumns(self._layout)
        return df.hint("rebalance", *self._layout) if is_merged else df

    def _part(self, writer: str) -> AppendTable:
        path = self._folder / f"writer={writer}"
        return AppendTable(
            self._spark, path, self._schema, list(self._layout), self._WRITE_OPTIONS
        )

    def _next_commit(self) -> int:
        last_id = self.last_commit()
        return 0 if last_id is None else last_id + 1

    def _date_name(self) -> Column:
        return coalesce(col(self._date).cast("string"), lit(NULL_DATE_PARTITION))

    def _replaced(self) -> CompactionMetadata:
        metadata = self._part(_MERGES).note()
        return (
            CompactionMetadata(**metadata)
            if metadata
            else CompactionMetadata({}, {}, 0)
        )

    def _stored(self, schema: str) -> tuple[DataFrame, CompactionMetadata]:
        """Return the current rows, with partition columns, and the metadata used to select them."""
        metadata = self._replaced()
        df = self._all_files(schema)
        if metadata != self._replaced():
            return self._stored(schema)
        commit_by_writer, commit_by_date = (
            from_json(lit(json.dumps(commit_map)), "MAP<STRING, BIGINT>")
            for commit_map in (metadata.writers, metadata.dates)
        )
        writer = col("writer")
        commit_id = col(COMMIT_COLUMN)
        is_superseded = when(
            writer == _MERGES, commit_id < commit_by_date[self._date_name()]
        )
        is_superseded = is_superseded.otherwise(commit_id <= commit_by_writer[writer])
        return df.filter(~is_superseded.eqNullSafe(True)), metadata

    def _all_files(self, schema: str) -> DataFrame:
        partition_fields = (
            f"{name} {'DATE' if name == self._date else 'STRING'}"
            for name in self._layout
        )
        schema = ", ".join(
            [schema, "writer STRING", f"{COMMIT_COLUMN} BIGINT", *partition_fields]
        )
        if not self._folder.has(""):
            return empty_table(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(self._folder.path)
        streams_dir = Folder(self._spark, self._folder / _STREAMS)
        for writer in streams_dir.names():
            sink_df = read_sink(self._spark, streams_dir / writer, schema)
            df = df.unionByName(sink_df.withColumn("writer", lit(writer)))
        return df

    def _stored_schema(self) -> str:
        """Return the table schema, extended with any extra columns found in its files."""
        if not self._folder.has_any(f"writer=*/{COMMIT_COLUMN}=*/{self._date}=*"):
            return self._schema
        stored_df = self._spark.read.option("mergeSchema", True).parquet(
            self._folder.path
        )
        extra_fields = stored_df.drop(
            *self._columns, *self._layout, "writer", COMMIT_COLUMN
        ).dtypes
        return ", ".join(
            [self._schema, *(f"`{name}` {dtype}" for name, dtype in extra_fields)]
        )

    def _superseded(self) -> list[str]:
        metadata = self._replaced()
        paths = [
            f"writer={writer}/{COMMIT_COLUMN}={commit_id}"
            for writer, compacted_id in metadata.writers.items()
            for commit_id in self._part(writer).commits()
            if commit_id <= compacted_id
        ]
        for commit_id in self._part(_MERGES).commits()[:-1]:
            commit_dir = f"writer={_MERGES}/{COMMIT_COLUMN}={commit_id}"
            dates = self._folder.values_of(self._date, under=commit_dir)
            stale_dirs = [
                f"{commit_dir}/{self._date}={date}"
                for date in dates
                if metadata.dates[date] > commit_id
            ]
            paths += stale_dirs if len(stale_dirs) < len(dates) else [commit_dir]
        return sorted(paths)
