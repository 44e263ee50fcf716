"""Query a running service through Spark's state store and the alert store.

Each result is a snapshot of the last micro-batch the service had completed at the time of the call.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from millwatch.operators import devices, incremental, status
from millwatch.schemas import TEMPERATURE
from millwatch.settings import DetectorSettings
from millwatch.sources.alert_stores import open_store
from millwatch.sources.folders import Folder
from millwatch.streaming.keyed import PLACEHOLDER_KEY, last_completed_batch_id
from millwatch.streaming.live_readings import look_up_series
from millwatch.streaming.processors import read_series_state
from millwatch.workspace import materialize

_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class ServiceConfig:
    """The service's latest startup config. Readers need only this and the checkpoint."""

    store: str
    sink: str
    writer: str
    settings: DetectorSettings

    def save(self, spark: SparkSession, checkpoint: str) -> None:
        """Save this config under the checkpoint directory."""
        starts_dir = Folder(spark, f"{checkpoint}/starts")
        starts_dir.remember(
            f"start={len(starts_dir.values_of('start'))}", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, checkpoint: str) -> ServiceConfig:
        """Load the most recently saved config."""
        starts_dir = Folder(spark, f"{checkpoint}/starts")
        if not (start_count := len(starts_dir.values_of("start"))):
            raise FileNotFoundError(f"no service has been started from {checkpoint}")
        config = json.loads(starts_dir.read_text(f"start={start_count - 1}"))
        return cls(**config | {"settings": DetectorSettings(**config["settings"])})


def read_status(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one status row: reading and alert counts, lifetime rate, series count, sink and window size."""
    return _Snapshot(spark, checkpoint).counters()


def read_devices(
    spark: SparkSession, checkpoint: str, site: str | None = None
) -> DataFrame:
    """Return the sorted device list with current statistics, optionally filtered by site."""
    return devices.build_device_list(_Snapshot(spark, checkpoint).stats(), site)


def read_series(
    spark: SparkSession, checkpoint: str, device_id: str, metric: str = TEMPERATURE
) -> DataFrame:
    """Return the current statistics of one series: one row, or none if it never reported."""
    settings = ServiceConfig.load(spark, checkpoint).settings
    return look_up_series(spark, checkpoint, device_id, metric, settings)


def read_dashboard(
    spark: SparkSession, checkpoint: str, alert_rows: int = 25
) -> DataFrame:
    """Return the service's counters, device tiles and latest alerts as of one completed micro-batch.

    The columns are the service time ``as_of``, followed by the sections of
    `millwatch.operators.status.build_dashboard`. Data is read eagerly, so later batches do not change
    the result. Dropout sweeps triggered by a batch's own arrivals run in the next batch, which
    starts even without new input.
    """
    for _ in range(_MAX_ATTEMPTS):
        snapshot = _Snapshot(spark, checkpoint)
        alerts = snapshot.store.read_through(snapshot.batch)
        if alerts is not None:
            dashboard_alerts = materialize(
                status.get_dashboard_alerts(alerts, alert_rows)
            )
            dashboard = status.build_dashboard(
                snapshot.counters(), snapshot.stats(), dashboard_alerts, alert_rows
            )
            return dashboard.select(snapshot.now().alias("as_of"), "*")
    raise RuntimeError(
        f"the alert store has moved on from the last batch of {checkpoint}"
    )


class _Snapshot:
    """Materialized per-series state, excluding open windows, as of the last completed batch."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        config = ServiceConfig.load(spark, checkpoint)
        self.batch = last_completed_batch_id(spark, checkpoint)
        self._settings = config.settings
        self.store = open_store(spark, config.store, config.sink, config.writer)
        self._state = materialize(read_series_state(spark, checkpoint, self.batch))
        self._is_named = col("device_id") != PLACEHOLDER_KEY

    def now(self) -> Column:
        return self._state.agg(_service_time()).scalar()

    def counters(self) -> DataFrame:
        processed = zeroifnull(F.sum(when(self._is_named, col("readings"))))
        uptime = greatest(_service_time() - F.min("first_arrival"), lit(1))
        return self._state.agg(
            processed.alias("processed"),
            zeroifnull(F.sum("alerts")).alias("alerts_fired"),
            status.rate_per_second(processed, uptime).alias("readings_per_second"),
            count_if(self._is_named).alias("active_keys"),
            lit(self.store.NAME).alias("sink"),
            lit(self._settings.window_millis).cast("long").alias("window_millis"),
        )

    def stats(self) -> DataFrame:
        windows = incremental.get_latest_windows(self._state.filter(self._is_named))
        return devices.format_window_stats(windows, self.now(), self._settings)


def _service_time() -> Column:
    """Return the time of the latest arrival across all series or, on an idle feed, the latest dropout."""
    return F.max(greatest("last_arrival", "last_dropout"))
