"""Tables maintained from a stream of alerts, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit, try_subtract
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.alert_feed import DEFAULT_LIMIT, newest
from millwatch.operators.incidents import (
    INCIDENT_GAP_MILLIS,
    INCIDENTS_SCHEMA,
    merge_incidents,
)
from millwatch.schemas import ALERTS_SCHEMA
from millwatch.sources.committed import UpsertTable
from millwatch.sources.live_store import DEFAULT_CAPACITY, LiveAlerts
from millwatch.streaming.checkpoints import claim_table, get_writer_name
from millwatch.streaming.feed import StreamSource
from millwatch.workspace import materialize

_INCIDENT_KEY = ["device_id", "start_ts"]


def incidents_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `start_incidents`. An incident merged into another is soft-deleted (0 alerts)."""
    return UpsertTable(
        spark, path, INCIDENTS_SCHEMA, _INCIDENT_KEY, is_live="alerts > 0"
    )


def start_incidents(
    spark: SparkSession,
    feed: StreamSource,
    table: str,
    checkpoint: str,
    gap_millis: int = INCIDENT_GAP_MILLIS,
) -> StreamingQuery:
    """Start a query that creates, extends and merges each device's incidents.

    The output table is the only state. Each micro-batch upserts only the incidents it changes.
    """
    output_table = incidents_table(spark, claim_table(spark, table, checkpoint))

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        time_ranges = alerts.groupBy("device_id").agg(
            expr("min(ts) first"), expr("max(ts) last")
        )
        time_gap = greatest(
            try_subtract("start_ts", "last"), try_subtract("first", "end_ts")
        )
        existing = output_table.read_keys(alerts, by=["device_id"])
        candidates = (
            existing.join(time_ranges, "device_id")
            .filter(time_gap <= gap_millis)
            .select(existing.columns)
        )
        candidates = materialize(candidates)
        merged = materialize(merge_incidents(candidates, alerts, gap_millis))
        tombstones = candidates.join(merged, _INCIDENT_KEY, "anti").withColumn(
            "alerts", lit(0)
        )
        output_table.upsert(
            merged.exceptAll(candidates).unionByName(tombstones), batch_id
        )

    return feed.for_each_batch(
        feed.read(spark, ALERTS_SCHEMA), checkpoint, process_batch
    )


def device_feeds_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of `start_device_feeds`."""
    return UpsertTable(spark, path, f"position INT, {ALERTS_SCHEMA}", ["device_id"])


def start_device_feeds(
    spark: SparkSession,
    feed: StreamSource,
    table: str,
    checkpoint: str,
    count: int = DEFAULT_LIMIT,
) -> StreamingQuery:
    """Maintain the latest ``count`` alerts for each device. The output table is the only state."""
    output_table = device_feeds_table(spark, claim_table(spark, table, checkpoint))

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        candidates = alerts.unionByName(output_table.read_keys(alerts).drop("position"))
        output_table.upsert(newest(candidates, count, per=["device_id"]), batch_id)

    return feed.for_each_batch(
        feed.read(spark, ALERTS_SCHEMA), checkpoint, process_batch
    )


def start_retention(
    spark: SparkSession,
    feed: StreamSource,
    store: str,
    checkpoint: str,
    capacity: int = DEFAULT_CAPACITY,
) -> StreamingQuery:
    """Retain the latest ``capacity`` alerts across all devices, plus a running total of alerts fired."""
    alert_store = LiveAlerts(
        spark, store, capacity, get_writer_name(spark, checkpoint, "retention")
    )
    return feed.for_each_batch(
        feed.read(spark, ALERTS_SCHEMA), checkpoint, alert_store.append
    )
