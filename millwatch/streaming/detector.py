"""Streaming detector jobs that produce alerts and running totals from a readings feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.numbers import floor_div
from millwatch.operators.dropouts import explode_sweep_alerts
from millwatch.operators.incremental import ALERT_COUNTERS
from millwatch.operators.rules import format_fired_alerts
from millwatch.schemas import ALERTS_SCHEMA, DROPOUT, READINGS_SCHEMA, column_names
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.alert_stores import AlertStore
from millwatch.sources.history import DEFAULT_COMPACT_AFTER, StreamedHistory
from millwatch.sources.tables import empty_table
from millwatch.streaming import keyed
from millwatch.streaming.checkpoints import get_writer_name
from millwatch.streaming.feed import StreamSource, with_cached_batch
from millwatch.streaming.inheritance import (
    PATTERNS,
    InheritedCheckpoint,
    check_not_retired,
    filter_after_seq,
)
from millwatch.streaming.processors import (
    READINGS_RECEIVED,
    PatternProcessor,
    SweepProcessor,
    read_initial_state,
)

READING_ALERTS_SCHEMA = f"{ALERTS_SCHEMA}, seq BIGINT"
COUNTERS_SCHEMA = (
    "processed BIGINT, rejected BIGINT, active_keys BIGINT, overheats BIGINT, flatlines BIGINT, "
    "spikes BIGINT, dropouts BIGINT, alerts_fired BIGINT"
)


def start_pattern_detection(
    spark: SparkSession,
    feed: StreamSource,
    store: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    merge_after: int = DEFAULT_COMPACT_AFTER,
) -> StreamingQuery:
    """Start a query that stores OVERHEAT, FLATLINE and SPIKE alerts, each with its reading's seq.

    The history is compacted after every ``merge_after`` micro-batches that contain alerts.
    """
    inherited = InheritedCheckpoint.to_start(spark, checkpoint, PATTERNS)
    writer = get_writer_name(spark, checkpoint, PATTERNS)
    history = StreamedHistory(spark, store, writer, READING_ALERTS_SCHEMA, merge_after)
    grouped_readings = keyed.group_raw_by_series(
        filter_after_seq(feed.read(spark, READINGS_SCHEMA), inherited.last_seq)
    )
    events = PatternProcessor(settings).events(
        grouped_readings, initial=read_initial_state(spark, checkpoint)
    )
    return store_alerts(events, feed, history, checkpoint, settings)


def store_alerts(
    events: DataFrame,
    feed: StreamSource,
    store: AlertStore,
    checkpoint: str,
    settings: DetectorSettings,
) -> StreamingQuery:
    """Start a query that extracts alerts from a processor's ``events`` and appends them to ``store``.

    If the checkpoint is handed over while the query runs, it fails instead of writing more alerts.
    """
    spark = events.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        check_not_retired(spark, checkpoint)
        is_dropout = col("kind") == DROPOUT
        first_sweep = floor_div(col("ts"), settings.dropout_sweep_millis)
        sweep_bounds = {
            "first_sweep": first_sweep,
            "last_sweep": first_sweep + col("amount") - 1,
        }
        dropout_alerts = explode_sweep_alerts(
            batch_df.filter(is_dropout).withColumns(sweep_bounds), settings
        )
        pattern_events = batch_df.filter(~is_dropout).withColumnRenamed(
            "kind", "pattern"
        )
        store.append(
            format_fired_alerts(pattern_events, settings).unionByName(
                dropout_alerts, True
            ),
            batch_id,
        )

    with keyed.state_on_disk(
        spark, InheritedCheckpoint.of(spark, checkpoint).partitions
    ):
        alerts = events.filter(col("kind") != READINGS_RECEIVED)
        return feed.for_each_batch(alerts, checkpoint, with_cached_batch(write_batch))


def start_counters(
    spark: SparkSession,
    feed: StreamSource,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a query that maintains running totals of readings, series and alerts.

    The totals are a streaming aggregation of detector events, so the state store preserves them
    across restarts. After each micro-batch they are available through `read_counters`, and to
    listeners as the observed metric 'totals' in the query progress.
    """
    processor = SweepProcessor(settings, feed.complete_through)
    events = processor.events(
        keyed.group_raw_by_series(feed.read(spark, READINGS_SCHEMA))
    )
    kind = col("kind")
    has_valid_key = col("device_id") != keyed.PLACEHOLDER_KEY

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")).otherwise(0))

    totals = events.agg(
        sum_amount_if((kind == READINGS_RECEIVED) & has_valid_key),
        sum_amount_if(~has_valid_key),
        count_if(col("is_new") & has_valid_key),
        *(sum_amount_if(kind == pattern) for pattern in (*ALERT_COUNTERS, DROPOUT)),
        sum_amount_if(kind != READINGS_RECEIVED),
    ).toDF(*column_names(COUNTERS_SCHEMA))
    writer = totals.observe("totals", *_counter_aggs()).writeStream
    with keyed.state_on_disk(events.sparkSession):
        return feed.start(writer.outputMode("complete").format("noop"), checkpoint)


def read_counters(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the totals from the last completed `start_counters` micro-batch, or zeros if there is none."""
    batch_id = keyed.last_completed_batch_id(spark, checkpoint)
    totals = empty_table(spark, COUNTERS_SCHEMA)
    if batch_id >= 0:
        # Operator IDs are numbered from the sink, and aggregation state has one field per total.
        state = keyed.read_state(spark, checkpoint, batch_id, operatorId=0)
        totals = state.select(col("value").cast(totals.schema)).select("value.*")
    return totals.agg(*_counter_aggs())


def _counter_aggs() -> list[Column]:
    return [
        coalesce(F.max(name), lit(0)).alias(name)
        for name in column_names(COUNTERS_SCHEMA)
    ]
