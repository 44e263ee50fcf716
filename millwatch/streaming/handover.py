"""Migrate detector state to a new checkpoint, where Spark loads it as the initial state.

A checkpoint is tied to its source, time mode and number of state partitions. Changing any of them
would otherwise reset the state: windows would be empty, runs interrupted, and dropouts undetected
for series that are inactive at the time. A handover migrates this state, one row per series, so
the new job raises the same alerts that the old one would have.

The new source may overlap the old one, but its seq must keep increasing: rows up to the last
processed seq are skipped. The old state is no longer read after the handover.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
)

from millwatch.operators.incremental import ALERT_COUNTERS
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.alert_stores import open_store
from millwatch.sources.detector_state import SCHEDULED_WRITER, DetectorState
from millwatch.sources.folders import Folder
from millwatch.sources.history import AlertHistory, open_quarantine_table
from millwatch.streaming.checkpoints import get_writer_name
from millwatch.streaming.ingest import QUARANTINE_ROLE
from millwatch.streaming.inheritance import PATTERNS, SERVICE, InheritedCheckpoint
from millwatch.streaming.keyed import last_completed_batch_id
from millwatch.streaming.monitor import ServiceConfig
from millwatch.streaming.open_window import OPEN_WINDOW_SCHEMA, OpenWindow
from millwatch.streaming.processors import read_full_state
from millwatch.streaming.service import FIRST_START
from millwatch.workspace import as_work_table


def hand_over(
    spark: SparkSession,
    quarantine: str,
    checkpoint: str,
    successor: str,
    partitions: int | None = None,
) -> None:
    """Migrate a stopped service to a new checkpoint to change its source, time mode or cluster size.

    Windows, runs, counters and sweep progress are copied to ``successor``, which will have
    ``partitions`` state partitions. It can be queried immediately, and the old ``checkpoint`` can
    no longer be started. If the service crashed after writing alerts but before committing their
    micro-batch, restart it once before migrating.
    """
    config = ServiceConfig.load(spark, checkpoint)
    batch_id = last_completed_batch_id(spark, checkpoint)
    _check_state_covers_alerts(
        open_store(spark, config.store, config.sink, config.writer).last_commit(),
        batch_id,
    )
    state = as_work_table(read_full_state(spark, checkpoint, batch_id))
    last_seq, feed_time = state.agg(F.max("last_seq"), F.max("last_arrival")).first()
    inherited = InheritedCheckpoint.of(spark, checkpoint)

    # The quarantine runs as a separate query, so it may be ahead of or behind the detector.
    quarantine_table = open_quarantine_table(
        spark, quarantine, get_writer_name(spark, checkpoint, QUARANTINE_ROLE)
    )
    last_rejected_df = quarantine_table.streamed().agg(
        greatest(F.max("seq"), lit(inherited.last_rejected))
    )

    source_dir = Folder(spark, checkpoint)
    first_start = (
        int(source_dir.read_text(FIRST_START))
        if source_dir.has(FIRST_START)
        else inherited.first_start
    )
    metadata = InheritedCheckpoint(
        SERVICE,
        last_seq,
        last_rejected_df.first()[0],
        feed_time,
        first_start,
        partitions,
    )
    if last_completed_batch_id(spark, checkpoint) != batch_id:
        raise ValueError(f"the service of {checkpoint} is still running: stop it first")
    metadata.leave(state, checkpoint, successor)
    replace(config, writer=get_writer_name(spark, successor, SERVICE)).save(
        spark, successor
    )


def go_live(
    spark: SparkSession,
    store: str,
    state: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    partitions: int | None = None,
) -> None:
    """Bootstrap the streaming pattern detector from the scheduled batch detector's state.

    Large backfills are faster in batch, where hot series are split into slices. This converts the
    ``state`` saved by `detect_new` with the same ``settings`` into the initial state of a new
    ``checkpoint`` for `start_pattern_detection`. The scheduled job can no longer run afterwards.
    """
    batch_state = DetectorState(spark, state, settings)
    _check_state_covers_alerts(
        AlertHistory(spark, store, SCHEDULED_WRITER).last_commit(), batch_state.mark()
    )
    # The list is bounded: a window has at most one tick per millisecond, however dense the series.
    ticks = sort_array(collect_list(struct("clock", "part.*")))
    windows = batch_state.open_windows().groupBy(*SERIES_KEYS).agg(ticks.alias("ticks"))
    full_state = (
        batch_state.series()
        .join(windows, list(SERIES_KEYS))
        .withColumn("window", _stored("ticks"))
    )
    full_state = full_state.select(
        "*", "window.*", sum(map(col, ALERT_COUNTERS.values())).alias("alerts")
    )
    metadata = InheritedCheckpoint(PATTERNS, batch_state.mark(), partitions=partitions)
    metadata.leave(full_state.drop("ticks", "window"), state, checkpoint)


def _check_state_covers_alerts(
    last_alert_commit: int | None, last_state_commit: int | None
) -> None:
    if last_alert_commit is not None and (
        last_state_commit is None or last_state_commit < last_alert_commit
    ):
        raise ValueError(
            "the stored alerts are ahead of the state: run the old job once more"
        )


def _stored(ticks_col: str) -> Column:
    """Serialize a sorted array of (clock, part fields) structs to the `OpenWindow` storage format."""

    def build_window(ticks: pa.StructArray) -> OpenWindow:
        clocks, *parts = (field.to_numpy() for field in ticks.flatten())
        return OpenWindow(clocks, np.array(parts, float))

    @arrow_udf(OPEN_WINDOW_SCHEMA)
    def serialize_windows(tick_arrays: pa.Array) -> pa.Array:
        window_type = pa.struct({"clocks": pa.binary(), "parts": pa.binary()})
        return pa.array(
            [build_window(ticks.values).stored() for ticks in tick_arrays], window_type
        )

    return serialize_windows(ticks_col)
