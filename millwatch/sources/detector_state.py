"""State persisted between batch runs of the scheduled detector. Streams use Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from millwatch.functions import moments
from millwatch.operators import incremental
from millwatch.operators.incremental import (
    SERIES_STATE_SCHEMA,
    TICKS_SCHEMA,
    StepResult,
)
from millwatch.primitives.joins import is_broadcastable
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DetectorSettings
from millwatch.sources.committed import COMMIT_COLUMN, AppendTable, UpsertTable
from millwatch.workspace import materialize

# Writer name that the scheduled detector uses when appending to the alert history.
SCHEDULED_WRITER = "scheduled"


class DetectorState:
    """The series and ticks state tables, stored under one directory.

    An incremental step shuffles and writes only the series it touches, and appends only its new
    ticks. After ``max_changes`` commits, the unexpired ticks are compacted into one. The series
    table is written last: its commit marks the step as complete, and its metadata lists the active
    tick commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DetectorSettings,
        max_changes: int = 20,
    ) -> None:
        self._series = UpsertTable(
            spark, f"{path}/series", SERIES_STATE_SCHEMA, SERIES_KEYS, max_changes
        )
        self._ticks = AppendTable(spark, f"{path}/ticks", TICKS_SCHEMA)
        self._settings = settings
        self._max_changes = max_changes

    def mark(self) -> int | None:
        """Return the high-water mark: the last saved step's commit ID, or None if there is none."""
        return self._series.last_commit()

    def series(self) -> DataFrame:
        """Return one state row for every series seen so far."""
        return self._series.read()

    def open_windows(self) -> DataFrame:
        """Return the ticks in each series' latest window, plus one for its last reading."""
        series = self.series()
        prior_ticks = incremental.filter_active_ticks(
            self._saved_ticks(), series, self._settings.window_millis
        )
        latest_ticks = series.groupBy(*SERIES_KEYS, "clock").agg(
            moments.summarize("last_value").alias("part")
        )
        return prior_ticks.unionByName(latest_ticks)

    def advance(
        self, readings: DataFrame, series_counts: DataFrame | None = None
    ) -> StepResult:
        """Compute the next incremental step from this state and cleaned ``readings``.

        Passing ``series_counts``, the ``count`` of readings per series, avoids two scans of them.
        """
        series = self._series.read_keys(
            readings if series_counts is None else series_counts
        )
        ticks = self._saved_ticks()
        if self.mark() is not None:
            series = materialize(series)
            join_side = broadcast(series) if is_broadcastable(series) else series
            ticks = incremental.filter_active_ticks(
                ticks, join_side, self._settings.window_millis
            )
        return incremental.advance(
            readings, series, ticks, self._settings, series_counts
        )

    def save(self, step: StepResult, commit_id: int) -> None:
        """Commit ``step`` as the new state. ``commit_id`` must exceed the high-water mark."""
        ticks = step.ticks
        active_ids = self._series.note().get("ticks", [])
        superseded_ids = []
        if len(active_ids) >= self._max_changes:
            window_millis = self._settings.window_millis
            active_ticks = incremental.filter_active_ticks(
                self._saved_ticks(), self.series(), window_millis
            )
            ticks, active_ids, superseded_ids = (
                ticks.unionByName(active_ticks),
                [],
                active_ids,
            )
        self._ticks.append(ticks, commit_id)
        self._series.upsert(step.series, commit_id, {"ticks": [*active_ids, commit_id]})
        self._ticks.discard(superseded_ids)

    def _saved_ticks(self) -> DataFrame:
        return self._ticks.read_commits(self._series.note().get("ticks", [])).drop(
            COMMIT_COLUMN
        )
