"""Table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.progress import get_incremental_load
from millwatch.operators import cleaning, devices, signals
from millwatch.schemas import DEVICE_STATS_SCHEMA, READINGS_SCHEMA, SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.committed import SnapshotTable, UpsertTable
from millwatch.sources.history import AlertHistory
from millwatch.sources.live_store import DEFAULT_CAPACITY, LiveAlerts
from millwatch.sources.tables import read_table

DEVICE_TABLE = f"{DEVICE_STATS_SCHEMA}, merge_action STRING"

_MINUTE_KEY = [*SERIES_KEYS, "minute_ts"]


def refresh_device_table(
    spark: SparkSession,
    source: str,
    table: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the current statistics of a readings table into the device table.

    Series that no longer report are kept. Readers see the old snapshot until the merge completes.
    """
    raw_df = read_table(spark, source, READINGS_SCHEMA)
    now = cleaning.last_arrival(raw_df)
    stats_df = devices.compute_current_stats(cleaning.normalize(raw_df), now, settings)
    target = SnapshotTable(spark, table, DEVICE_TABLE)
    target.replace(
        devices.upsert_stats(target.read(), stats_df, now, settings),
        target.next_commit(),
    )
    return target.read()


def roll_up_minutes(
    spark: SparkSession, source: str, table: str, through_seq: int | None = None
) -> DataFrame:
    """Aggregate readings added since the last run into the per-minute summary table.

    Only the affected minutes are upserted, regardless of how late the readings arrive.
    """
    target = UpsertTable(spark, table, signals.MINUTE_SUMMARIES_SCHEMA, _MINUTE_KEY)
    raw_df = read_table(spark, source, READINGS_SCHEMA)
    new_df, last_seq, _ = get_incremental_load(
        raw_df, target.last_commit(), through_seq
    )
    if last_seq is not None:
        updates_df = signals.summarize_by_minute(cleaning.normalize(new_df))
        existing_df = target.read_keys(updates_df)
        target.upsert(
            signals.merge_minute_summaries(updates_df.unionByName(existing_df)),
            last_seq,
        )
    return signals.flatten_minute_summaries(target.read())


def trim_live_alerts(
    spark: SparkSession, store: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Trim the live store to its latest ``capacity`` alerts, preserving the lifetime count."""
    live_store = LiveAlerts(spark, store, capacity)
    live_store.trim()
    return live_store.read()


def compact_history(
    spark: SparkSession, store: str, expire_before: int | None = None
) -> list[str]:
    """Compact the history's small files by date and expire alerts older than ``expire_before``.

    Concurrent appends are safe. Each run deletes only the superseded files that it wrote itself;
    a running job does so on its next append. Superseded folders written by other runs are returned
    for their owner to remove.
    """
    history = AlertHistory(spark, store)
    history.compact(expire_before)
    return history.superseded()
