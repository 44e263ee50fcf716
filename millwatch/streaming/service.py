"""End-to-end live service: reads any stream, evaluates all four patterns and stores only alerts.

While messages arrive, sweeps follow the feed's arrival times, so a backlog raises the same alerts
it would have raised live. When the feed is idle, Spark timers keep sweeps running on the service's
clock. `millwatch.streaming.monitor` can read the service's state, even while it is running.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millwatch.functions.topics import check_filter
from millwatch.operators import decoding
from millwatch.operators.decoding import DEFAULT_TOPIC_FILTER
from millwatch.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.alert_stores import BOUNDED, open_store
from millwatch.sources.folders import Folder
from millwatch.sources.history import DEFAULT_COMPACT_AFTER
from millwatch.sources.live_store import DEFAULT_CAPACITY
from millwatch.streaming import keyed
from millwatch.streaming.checkpoints import get_writer_name
from millwatch.streaming.detector import store_alerts
from millwatch.streaming.feed import StreamingJob, StreamSource
from millwatch.streaming.ingest import start_quarantine
from millwatch.streaming.inheritance import (
    SERVICE,
    InheritedCheckpoint,
    filter_after_seq,
)
from millwatch.streaming.monitor import ServiceConfig
from millwatch.streaming.processors import (
    Clock,
    ClockProcessor,
    SweepProcessor,
    read_initial_state,
    wall_clock,
)

# Checkpoint file that records the time from which clock-driven sweeps run.
FIRST_START = "first_start"

# One empty micro-batch reads the clock, and the next confirms that no input was pending then.
_IDLE_BATCHES_TO_SWEEP = 2


def start_service(
    spark: SparkSession,
    feed: StreamSource,
    store: str,
    quarantine: str,
    checkpoint: str,
    topic_filter: str = DEFAULT_TOPIC_FILTER,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    clock: Clock | None = wall_clock,
    sink: str = BOUNDED,
    capacity: int = DEFAULT_CAPACITY,
    merge_after: int = DEFAULT_COMPACT_AFTER,
) -> StreamingJob:
    """Start the service, which evaluates all four patterns on its input and stores only alerts.

    ``feed`` is a folder of messages, or a `Stream` of messages or raw readings. If ``sink`` is
    'bounded', ``store`` retains the latest ``capacity`` alerts. If it is 'history', all alerts are
    retained and the store is compacted after every ``merge_after`` micro-batches with alerts.

    When the feed is idle, ``clock`` drives the sweeps, so the service runs until it is stopped.
    Sweeps missed during downtime are backfilled, but none from before the first start. Without a
    clock, only the feed advances time, as replays require; rejected rows advance it too. A
    checkpoint is tied to the clock mode it started in; `handover.hand_over` migrates to a new one.
    """
    check_filter(topic_filter)
    if clock and feed.every is None:
        raise ValueError(
            "a service with a clock never ends, so its feed needs an interval"
        )
    inherited = InheritedCheckpoint.to_start(spark, checkpoint, SERVICE)
    writer = get_writer_name(spark, checkpoint, SERVICE)
    last_seq = inherited.last_seq
    alert_store = open_store(spark, store, sink, writer, capacity, merge_after)
    df = feed.read(
        spark, MESSAGES_SCHEMA if feed.offers(MESSAGES_SCHEMA) else READINGS_SCHEMA
    )
    ServiceConfig(str(store), sink, writer, settings).save(spark, checkpoint)

    processor = SweepProcessor(settings, feed.complete_through)
    if clock:
        start_ts = inherited.first_start or clock(time.time_ns() // 1_000_000)
        first_start = int(
            Folder(spark, checkpoint).remember(FIRST_START, str(start_ts))
        )
        processor = ClockProcessor(settings, feed.complete_through, clock, first_start)
        df = _with_heartbeat_source(df)
    else:
        df = filter_after_seq(df, last_seq)
    if feed.offers(MESSAGES_SCHEMA):
        decoded_df = decoding.decode(df, topic_filter)
        series = keyed.group_by_series(decoded_df, col("reason").isNull(), last_seq)
    else:
        series = keyed.group_raw_by_series(df, last_seq)
    events_df = processor.events(series, initial=read_initial_state(spark, checkpoint))
    return StreamingJob(
        lambda: store_alerts(events_df, feed, alert_store, checkpoint, settings),
        lambda: start_quarantine(spark, feed, quarantine, checkpoint, topic_filter),
    )


def await_sweeps(service: StreamingJob) -> None:
    """Block until a clock-driven service has processed all input and all sweeps due by now."""
    query, min_batch_id = service.queries[0], None
    while not service.awaitTermination(0):
        batches = [
            batch for batch in query.recentProgress if "addBatch" in batch.durationMs
        ]
        if min_batch_id is None:
            # The in-flight batch may have read the clock earlier, even before a restart.
            min_batch_id = batches[-1].batchId + 2 if batches else 0
        recent = batches[1:][-_IDLE_BATCHES_TO_SWEEP:]
        is_idle = not any(
            source.numInputRows for batch in recent for source in batch.sources[:-1]
        )
        if (
            len(recent) == _IDLE_BATCHES_TO_SWEEP
            and recent[0].batchId >= min_batch_id
            and is_idle
        ):
            return


def _with_heartbeat_source(df: DataFrame) -> DataFrame:
    """Union ``df`` with a rate source that keeps advancing its offset but emits no rows.

    A restarted query runs no micro-batch, and so fires no timer, until some offset has advanced.
    """
    heartbeat_df = (
        df.sparkSession.readStream.format("rate").load().filter(lit(False)).select()
    )
    return df.unionByName(heartbeat_df, allowMissingColumns=True)
