"""Raise DROPOUT alerts using Spark's keyed state timeouts, on arrival time or wall-clock time.

The state of each series is its last arrival and one timer. Each task first deduplicates its
readings by series and sweep, so a hot series sends only a few rows to the stateful operator.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millwatch.functions.numbers import ceil_div
from millwatch.operators import cleaning
from millwatch.operators.dropouts import explode_sweep_alerts
from millwatch.schemas import (
    ALERT_COLUMNS,
    DROPOUT,
    READINGS_SCHEMA,
    SERIES_KEYS,
    column_names,
)
from millwatch.settings import DEFAULT_SETTINGS, LONG_MAX, DetectorSettings
from millwatch.sources.history import AlertHistory, StreamedHistory
from millwatch.streaming.checkpoints import get_writer_name
from millwatch.streaming.feed import StreamSource, with_cached_batch

_DROPOUT_STATE_SCHEMA = "seq BIGINT, site STRING, ts BIGINT, next_sweep BIGINT"
_SILENCES_SCHEMA = "device_id STRING, metric STRING, site STRING, first_sweep BIGINT, last_sweep BIGINT"


class _DropoutState(NamedTuple):
    """A series' last arrival, and the first sweep that has not yet evaluated the series."""

    seq: int
    site: str
    ts: int
    next_sweep: int

    def next_alert(self, settings: DetectorSettings) -> int:
        """Return the first sweep that will detect a dropout if no more readings arrive."""
        overdue_sweep = (
            self.ts + settings.dropout_millis
        ) // settings.dropout_sweep_millis + 1
        return max(self.next_sweep, overdue_sweep)

    def alarm(self, settings: DetectorSettings) -> int:
        """Return the timestamp of `next_alert` in milliseconds."""
        return min(self.next_alert(settings) * settings.dropout_sweep_millis, LONG_MAX)

    def moved_on_to(self, sweep: int) -> _DropoutState:
        """Return a copy with all sweeps before ``sweep`` marked as processed."""
        return self._replace(next_sweep=max(self.next_sweep, sweep))


def start_sweeps(
    spark: SparkSession,
    feed: StreamSource,
    store: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start sweeps driven by the feed's arrival times, so that a replay raises the same alerts.

    The watermark follows the receiver's clock, so micro-batches must be ordered by arrival_ts.
    """
    complete_through = feed.complete_through

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        current = _DropoutState(*state.get) if state.exists else None
        silences = []
        for arrival in _sorted_arrivals(batches):
            current = current or arrival
            silences.append(
                (current.site, current.next_alert(settings), arrival.next_sweep - 1)
            )
            current = max(current, arrival).moved_on_to(
                max(current.next_sweep, arrival.next_sweep)
            )
        if current is None:
            return
        # The watermark lags the latest arrival by 1 ms, and timers lag it by another 1 ms.
        watermark = state.getCurrentWatermarkMs()
        last_sweep = complete_through(watermark + 1) // settings.dropout_sweep_millis
        silences.append((current.site, current.next_alert(settings), last_sweep))
        current = current.moved_on_to(last_sweep + 1)
        state.update(tuple(current))
        state.setTimeoutTimestamp(max(current.alarm(settings) - 2, watermark, 1))
        yield from _silences_to_pandas(key, silences)

    silences_df = (
        _read_sweep_input(spark, feed, settings.dropout_sweep_millis)
        .withColumn("arrival", timestamp_millis("arrival_ts"))
        .withWatermark("arrival", "1 millisecond")
        .groupBy(*SERIES_KEYS)
        .applyInPandasWithState(
            update_state,
            _SILENCES_SCHEMA,
            _DROPOUT_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return _start_history_sink(
        explode_sweep_alerts(silences_df, settings), feed, store, checkpoint
    )


def start_wall_clock_watch(
    spark: SparkSession,
    feed: StreamSource,
    store: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start sweeps driven by processing time, so that alerts fire even if the whole feed stops.

    The query runs until it is stopped. Sweeps missed during downtime are not backfilled.
    """
    if feed.every is None:
        raise ValueError("a wall-clock watch never ends, so its feed needs an interval")

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        now = state.getCurrentProcessingTimeMs()
        current_sweep = now // settings.dropout_sweep_millis
        stored = [_DropoutState(*state.get)] if state.exists else []
        latest = max([*stored, *_sorted_arrivals(batches)], default=None)
        if latest is None:
            return
        next_sweep = stored[0].next_sweep if stored else current_sweep + 1
        current = latest._replace(next_sweep=next_sweep).moved_on_to(current_sweep)
        silence = (current.site, current.next_alert(settings), current_sweep)
        current = current.moved_on_to(current_sweep + 1)
        state.update(tuple(current))
        # A timer fires only in a micro-batch that starts strictly after it.
        state.setTimeoutDuration(max(current.alarm(settings) - 1 - now, 1))
        yield from _silences_to_pandas(key, [silence])

    # All readings in a micro-batch count as arriving now, so use one unbounded sweep interval.
    silences_df = (
        _read_sweep_input(spark, feed, LONG_MAX)
        .groupBy(*SERIES_KEYS)
        .applyInPandasWithState(
            update_state,
            _SILENCES_SCHEMA,
            _DROPOUT_STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return _start_history_sink(
        explode_sweep_alerts(silences_df, settings), feed, store, checkpoint
    )


def read_dropouts(spark: SparkSession, store: str) -> DataFrame:
    """Read the DROPOUT alerts from an alert history."""
    alerts_df = AlertHistory(spark, store).read()
    return alerts_df.where(col("pattern") == DROPOUT).select(*ALERT_COLUMNS)


def _read_sweep_input(
    spark: SparkSession, feed: StreamSource, sweep_millis: int
) -> DataFrame:
    """Return the readings that can affect a sweep.

    Invalid readings are kept with null keys so that they still advance the watermark.
    """

    def deduplicate_by_sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("seq", ignore_index=True)
            is_latest = ~batch.duplicated([*SERIES_KEYS, "next_sweep"], keep="last")
            yield batch[is_latest | (batch.index == batch["arrival_ts"].argmax())]

    exprs = cleaning.cleaning_expressions()
    readings_df = feed.read(spark, READINGS_SCHEMA).select(
        *(
            when(cleaning.is_valid_reading(), exprs[name]).alias(name)
            for name in (*SERIES_KEYS, "site")
        ),
        "seq",
        exprs["ts"].alias("ts"),
        "arrival_ts",
        ceil_div(col("arrival_ts"), sweep_millis).alias("next_sweep"),
    )
    return readings_df.mapInPandas(deduplicate_by_sweep, readings_df.schema)


def _sorted_arrivals(batches: Iterator[pd.DataFrame]) -> list[_DropoutState]:
    """Return a series' valid readings, sorted by sweep."""
    row_batches = (
        zip(*(batch[name].tolist() for name in _DropoutState._fields))
        for batch in batches
    )
    arrivals = (_DropoutState(*row) for rows in row_batches for row in rows)
    return sorted((a for a in arrivals if pd.notna(a.site)), key=lambda a: a.next_sweep)


def _silences_to_pandas(key: tuple, silences: list[tuple]) -> Iterator[pd.DataFrame]:
    rows = [
        (*key, site, first, last) for site, first, last in silences if first <= last
    ]
    if rows:
        yield pd.DataFrame(rows, columns=column_names(_SILENCES_SCHEMA))


def _start_history_sink(
    alerts_df: DataFrame, feed: StreamSource, store: str, checkpoint: str
) -> StreamingQuery:
    spark = alerts_df.sparkSession
    history = StreamedHistory(spark, store, get_writer_name(spark, checkpoint, "watch"))
    return feed.for_each_batch(alerts_df, checkpoint, with_cached_batch(history.append))
