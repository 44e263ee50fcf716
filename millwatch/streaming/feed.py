"""Streaming sources and helpers for running their queries."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwatch.schemas import column_names
from millwatch.sources.tables import enforce_schema

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.1


@dataclass(frozen=True, kw_only=True)
class StreamSource(ABC):
    """A streaming source and its trigger configuration.

    Detectors expect micro-batches in arrival order. Rows within a batch may be in any order.

    Attributes:
        every: the trigger interval, such as "10 seconds". If unset, the job processes all
            available data and stops.
        ends_at: the final arrival time, if the stream is known to be complete.
        whole_instants: whether rows with the same arrival time are always in the same micro-batch.
    """

    every: str | None = None
    ends_at: int | None = None
    whole_instants: bool = False

    @abstractmethod
    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""

    def offers(self, schema: str) -> bool:
        """Return whether `read` supports ``schema``."""
        return True

    @property
    def complete_through(self) -> Callable[[int], int]:
        """A function mapping the latest arrival time to the last timestamp with complete input."""
        whole_instants = self.whole_instants
        end_ts = self.ends_at
        return lambda latest_ts: (
            latest_ts
            if whole_instants or end_ts is not None and latest_ts >= end_ts
            else latest_ts - 1
        )

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start a query with this source's trigger."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", query_checkpoint_path(checkpoint))
            .trigger(**trigger_options)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        checkpoint: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its batch ID."""
        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint
        )


@dataclass(frozen=True)
class Feed(StreamSource):
    """A file-based streaming source.

    Attributes:
        folder: the landing directory, searched recursively.
        max_files: the maximum number of files per micro-batch.
        format: any Spark file format. With "json", payloads are Base64-encoded.
    """

    folder: str
    max_files: int | None = None
    format: str = "parquet"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a stream with the given schema."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.format(self.format).load(self.folder)


@dataclass(frozen=True)
class Stream(StreamSource):
    """A source backed by any replayable streaming DataFrame, such as one from Kafka or a table."""

    rows: DataFrame

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Select the columns in ``schema``, raising ValueError on missing columns or wrong types."""
        return enforce_schema(self.rows, schema, "the stream")

    def offers(self, schema: str) -> bool:
        """Return whether the DataFrame has every column named in ``schema``."""
        return set(column_names(schema)) <= set(self.rows.columns)


class StreamingJob:
    """A group of streaming queries that start and stop together, used like a single query."""

    def __init__(self, *query_factories: Callable[[], StreamingQuery]) -> None:
        self.queries: list[StreamingQuery] = []
        try:
            for start_query in query_factories:
                self.queries.append(start_query())
        except BaseException:
            self.stop()
            raise

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for all queries and return whether they terminated within ``timeout``.

        If a query fails, stop the others and re-raise its exception.
        """
        start_time = time.monotonic()
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                if timeout is not None and time.monotonic() - start_time >= timeout:
                    return False
        except BaseException:
            self.stop()
            raise
        return True

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def query_checkpoint_path(checkpoint: str) -> str:
    """Return the path where Spark stores the query's offsets, commits and state."""
    return f"{checkpoint}/query"


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to cache each batch and skip empty ones, for expensive or stateful streams.

    A stateful operator must run exactly once per batch, even if ``handler`` skips that batch as
    already processed.
    """

    def cached_handler(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cached_handler
