"""Replay recorded tables through the streaming jobs, restarting the jobs between input batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.times import MINUTE, SECOND
from millwatch.jobs import detecting, serving
from millwatch.jobs.progress import get_seq_boundaries
from millwatch.operators import devices
from millwatch.plans.dataset import table, table_path
from millwatch.schemas import READINGS_SCHEMA
from millwatch.settings import DEFAULT_SETTINGS, LONG_MAX, DetectorSettings
from millwatch.sources.alert_stores import HISTORY, KINDS, open_store
from millwatch.sources.history import AlertHistory, open_readings_table
from millwatch.sources.live_store import DEFAULT_CAPACITY, LiveAlerts
from millwatch.streaming import (
    detector,
    handover,
    ingest,
    live_alerts,
    live_readings,
    monitor,
    service,
    silence,
)
from millwatch.streaming.feed import Feed, StreamingJob, Stream
from millwatch.streaming.processors import Clock
from millwatch.streaming.replay import Replay
from millwatch.workspace import new_work_folder

_DEFAULT_NUM_BATCHES = 2
# How often a continuously running service polls for new input.
_FAST_TRIGGER_INTERVAL = "200 milliseconds"


def stream_messages_to_alerts(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay messages through the end-to-end streaming service and return the stored alerts."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "messages"), instalments)
    return (
        AlertHistory(spark, replay.through(_make_service_starter(replay)))
        .read()
        .drop("alert_date")
    )


def service_dead_feed_alerts(
    spark: SparkSession,
    data_dir: str,
    instalments: int = _DEFAULT_NUM_BATCHES,
    silence_millis: int = MINUTE,
) -> DataFrame:
    """Return the alert history after the feed stops and the clock advances across a restart."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "messages"), instalments)
    last_batch_id = max(replay.numbers, default=0)
    end_ts = replay.ends_at or 0
    # While the clock lags behind the feed, sweeps are driven by arrival times.
    clock_times = [-LONG_MAX] * max(last_batch_id, 1) + [
        end_ts + silence_millis // 2,
        end_ts + silence_millis,
    ]
    for batch_id, now in enumerate(clock_times):
        replay.land(batch_id)
        with _running_service(replay, clock=_fixed_clock(now)) as job:
            service.await_sweeps(job)
    return AlertHistory(spark, replay.work / "output").read()


def service_status(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the service's published 'status' and 'devices' sections at the end of the feed."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "messages"), instalments)
    for batch_id in replay.numbers or [0]:
        replay.land(batch_id)
        with _running_service(replay) as job:
            job.processAllAvailable()
    status_df = monitor.read_status(spark, replay.work / "checkpoint")
    devices_df = devices.cast_to_served_schema(
        monitor.read_devices(spark, replay.work / "checkpoint")
    )
    return status_df.selectExpr(
        "'status' AS section", "1L AS position", "*"
    ).unionByName(
        devices_df.withColumn("section", lit("devices")), allowMissingColumns=True
    )


def service_alert_pages(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Seed the alert history, run the service and return the alert page for each feed request."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "messages"), instalments)
    AlertHistory(spark, replay.work / "output").append(
        table(spark, data_dir, "alert_log")
    )
    store_path = replay.through(_make_service_starter(replay))
    return serving.alert_pages(
        spark, store_path, table(spark, data_dir, "alert_requests")
    )


def service_alert_stores(
    spark: SparkSession,
    data_dir: str,
    instalments: int = _DEFAULT_NUM_BATCHES,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Return the requested alert pages and the ``alerts_fired`` count for each ``store`` kind.

    Each store is seeded with historical alerts, then used as the sink of a service that consumes
    the readings stream.
    """
    replay = Replay.in_arrival_order(table(spark, data_dir, "readings"), instalments)
    readings_stream = Stream(
        replay.feed().read(spark, READINGS_SCHEMA), whole_instants=True
    )
    store_paths = {kind: replay.work / f"{kind}/store" for kind in KINDS}
    for kind, path in store_paths.items():
        open_store(spark, path, kind, capacity=capacity).append(
            table(spark, data_dir, "alert_log")
        )
    start = partial(
        service.start_service, spark, readings_stream, clock=None, capacity=capacity
    )
    for batch_id in replay.numbers:
        replay.land(batch_id)
        for kind, path in store_paths.items():
            work_paths = (
                replay.work / f"{kind}/{name}" for name in ("quarantine", "checkpoint")
            )
            start(path, *work_paths, sink=kind).awaitTermination()

    def read_store_pages(kind: str, path: str) -> DataFrame:
        pages_df = serving.alert_pages(
            spark, path, table(spark, data_dir, "alert_requests")
        )
        alerts_fired_col = lit(open_store(spark, path).alerts_fired()).cast("long")
        return pages_df.select(
            lit(kind).alias("store"), "*", alerts_fired_col.alias("alerts_fired")
        )

    return reduce(
        DataFrame.union,
        (read_store_pages(kind, path) for kind, path in store_paths.items()),
    )


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two dashboard snapshots from the running service, numbered by ``poll``.

    The first is taken after half of the messages and the second after all of them. The service
    is restarted once, after the first quarter.
    """
    replay = Replay.by_shares(table(spark, data_dir, "messages"), [0.25, 0.5])
    snapshot_dfs = []
    replay.land(0)
    with _running_service(replay) as job:
        job.processAllAvailable()
    with _running_service(replay) as job:
        for poll in (1, 2):
            replay.land(poll)
            job.processAllAvailable()
            dashboard_df = devices.cast_to_served_schema(
                monitor.read_dashboard(spark, replay.work / "checkpoint")
            )
            snapshot_dfs.append(dashboard_df.select(lit(poll).alias("poll"), "*"))
    return reduce(DataFrame.union, snapshot_dfs)


def service_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate to a new checkpoint halfway through the readings and return the alert history.

    The new checkpoint has one more state partition, so nearly every series moves to another task.
    """
    replay = Replay.in_arrival_order(
        table(spark, data_dir, "readings"), _DEFAULT_NUM_BATCHES
    )
    readings_stream = Stream(
        replay.feed().read(spark, READINGS_SCHEMA), whole_instants=True
    )
    store_path, old_checkpoint, new_checkpoint = (
        replay.work / name for name in ("output", "checkpoint", "successor")
    )
    start = partial(_make_service_starter(replay), spark, readings_stream, store_path)
    replay.land(0)
    start(checkpoint=old_checkpoint).awaitTermination()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    handover.hand_over(
        spark,
        replay.work / "quarantine",
        old_checkpoint,
        new_checkpoint,
        num_partitions,
    )
    replay.land(1)
    start(checkpoint=new_checkpoint).awaitTermination()
    return AlertHistory(spark, store_path).read().drop("alert_date")


def scheduled_then_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process half of the readings in batch mode, switch to streaming and return the alerts."""
    replay = Replay.in_seq_order(table(spark, data_dir, "readings"), instalments=1)
    store_path, state_path, checkpoint = (
        replay.work / name for name in ("output", "state", "checkpoint")
    )
    for midpoint_seq in get_seq_boundaries(replay.recording, 2):
        detecting.detect_new(
            spark,
            table_path(data_dir, "readings"),
            store_path,
            state_path,
            midpoint_seq,
        )
    handover.go_live(spark, store_path, state_path, checkpoint)
    replay.through(detector.start_pattern_detection)
    return AlertHistory(spark, store_path).read().drop("alert_date")


def stream_ingest(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Ingest the message feed and return the resulting readings table."""
    replay = Replay.in_seq_order(table(spark, data_dir, "messages"), instalments)
    output_path = replay.through(
        ingest.start_ingest, quarantine=new_work_folder(spark, "quarantine")
    )
    return open_readings_table(spark, output_path).read()


def stream_detect_alerts(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the overheat, flatline and spike alerts detected in the readings feed."""
    replay = Replay.in_seq_order(table(spark, data_dir, "readings"), instalments)
    store_path = replay.through(detector.start_pattern_detection)
    return (
        AlertHistory(spark, store_path, schema=detector.READING_ALERTS_SCHEMA)
        .read()
        .drop("alert_date")
    )


def stream_dropout_alerts(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the dropout alerts raised by timers as the feed's time advances."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "readings"), instalments)
    return silence.read_dropouts(spark, replay.through(silence.start_sweeps))


def stream_counters(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the running totals at the end of the feed."""
    replay = Replay.in_arrival_order(table(spark, data_dir, "readings"), instalments)
    for batch_id in replay.numbers:
        replay.land(batch_id)
        detector.start_counters(
            spark, replay.feed(), replay.work / "checkpoint"
        ).awaitTermination()
    return detector.read_counters(spark, replay.work / "checkpoint")


def stream_device_stats(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the live table of window statistics for each series."""
    replay = Replay.in_seq_order(table(spark, data_dir, "readings"), instalments)
    output_path = replay.through(live_readings.start_device_stats)
    return devices.cast_to_served_schema(
        live_readings.read_device_stats(spark, output_path)
    )


def stream_site_windows(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return one-minute sliding windows per site and metric, with a ten-second slide."""
    replay = Replay.in_seq_order(table(spark, data_dir, "readings"), instalments)
    return live_readings.read_site_windows(
        spark, replay.through(live_readings.start_site_windows)
    )


def stream_heat_with_vibration(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return high-temperature readings joined to high-vibration readings from the same machine."""
    replay = Replay.in_seq_order(table(spark, data_dir, "readings"), instalments)
    output_path = replay.through(live_readings.start_confirmations)
    return live_readings.read_confirmations(spark, output_path)


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the alert log and return the live incident table."""
    replay = Replay.in_any_order(table(spark, data_dir, "alert_log"), instalments)
    return live_alerts.incidents_table(
        spark, replay.through(live_alerts.start_incidents)
    ).read()


def stream_alert_feed(
    spark: SparkSession, data_dir: str, instalments: int = _DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the live table of the latest 50 alerts per device."""
    replay = Replay.in_any_order(table(spark, data_dir, "alert_log"), instalments)
    output_path = replay.through(live_alerts.start_device_feeds)
    return live_alerts.device_feeds_table(spark, output_path).read()


def stream_alert_retention(
    spark: SparkSession,
    data_dir: str,
    instalments: int = 3,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Return the fleet's latest alerts from the live store, with the total number ever fired."""
    replay = Replay.in_any_order(table(spark, data_dir, "alert_log"), instalments)
    return LiveAlerts(
        spark, replay.through(live_alerts.start_retention, capacity=capacity)
    ).read()


def live_dropout_watch(
    spark: SparkSession,
    data_dir: str,
    sweeps: int = 2,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return all wall-clock DROPOUT alerts raised after the feed delivers its readings and stops.

    The query never terminates on its own, so it is stopped after ``sweeps`` sweeps.
    """
    work_dir = new_work_folder(spark, "watch")
    period_millis = settings.dropout_sweep_millis
    table(spark, data_dir, "readings").write.parquet(f"{work_dir}/landed")
    feed = Feed(f"{work_dir}/landed", every=f"{period_millis} milliseconds")
    store_path = f"{work_dir}/store"
    query = silence.start_wall_clock_watch(
        spark, feed, store_path, f"{work_dir}/checkpoint", settings
    )
    try:
        _await_sweeps(query, sweeps, period_millis)
    finally:
        query.stop()
    return silence.read_dropouts(spark, store_path)


def _make_service_starter(replay: Replay, clock: Clock | None = None) -> partial:
    quarantine_path = replay.work / "quarantine"
    return partial(
        service.start_service, quarantine=quarantine_path, clock=clock, sink=HISTORY
    )


@contextmanager
def _running_service(
    replay: Replay, clock: Clock | None = None
) -> Iterator[StreamingJob]:
    """Run the service during the ``with`` block, draining the quarantine query before stopping."""
    spark = replay.recording.sparkSession
    work_dir = replay.work
    start = _make_service_starter(replay, clock)
    job = start(
        spark,
        replay.feed(_FAST_TRIGGER_INTERVAL),
        work_dir / "output",
        checkpoint=work_dir / "checkpoint",
    )
    try:
        yield job
        job.queries[-1].processAllAvailable()
    finally:
        job.stop()


def _fixed_clock(now: int) -> Clock:
    return lambda wall_time: now


def _await_sweeps(query: StreamingQuery, sweeps: int, period_millis: int) -> None:
    """Wait for micro-batches to complete in ``sweeps`` distinct periods after the first period."""
    seen_periods = set()
    while len(seen_periods) <= sweeps and not query.awaitTermination(0.1):
        start_times = (
            datetime.fromisoformat(progress.timestamp)
            for progress in query.recentProgress
        )
        seen_periods |= {
            round(start_time.timestamp() * SECOND) // period_millis
            for start_time in start_times
        }
