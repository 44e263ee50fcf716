"""Run the detector incrementally, resuming each batch from the previous batch's state.

The state is two tables. *Series* has one row per series: its last reading, clock, run lengths and
lifetime counts. *Ticks* has the rest of each open window, aggregated per millisecond. Neither grows
with a series' sampling rate or history length, and results do not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from millwatch.functions import moments
from millwatch.operators import rules
from millwatch.operators.series import by_arrival, with_fault_runs, with_history
from millwatch.primitives import scans
from millwatch.primitives.trailing import with_trailing_window
from millwatch.schemas import FLATLINE, OVERHEAT, SERIES_KEYS, SPIKE
from millwatch.settings import DetectorSettings
from millwatch.workspace import freeing_work_tables, materialize

SERIES_STATE_SCHEMA = (
    "device_id STRING, metric STRING, last_seq BIGINT, site STRING, last_ts BIGINT, "
    "last_value DOUBLE, clock BIGINT, window_count BIGINT, window_mean DOUBLE, breach_run BIGINT, "
    "repeat_run BIGINT, readings BIGINT, overheats BIGINT, flatlines BIGINT, spikes BIGINT, "
    "window_m2 DOUBLE, window_min DOUBLE, window_max DOUBLE"
)
TICKS_SCHEMA = f"device_id STRING, metric STRING, clock BIGINT, part {moments.TYPE}"

ALERT_COUNTERS = {OVERHEAT: "overheats", FLATLINE: "flatlines", SPIKE: "spikes"}


@dataclass(frozen=True)
class StepResult:
    """The output of one batch: its ``alerts``, updated ``series`` rows and new ``ticks``."""

    alerts: DataFrame
    series: DataFrame
    ticks: DataFrame


def advance(
    readings: DataFrame,
    series: DataFrame,
    ticks: DataFrame,
    settings: DetectorSettings,
    row_counts: DataFrame | None = None,
) -> StepResult:
    """Process cleaned ``readings`` that arrived after all those reflected in ``series`` and ``ticks``.

    ``row_counts`` optionally provides the batch's precomputed ``count`` per series.
    """
    state_rows = series.select(
        *SERIES_KEYS,
        col("last_seq").alias("seq"),
        col("last_value").alias("value"),
        col("clock").alias("ts"),
        "breach_run",
        "repeat_run",
        lit(False).alias("is_new"),
    )
    rows = readings.drop("arrival_ts").withColumn("is_new", lit(True))
    rows = rows.unionByName(state_rows, allowMissingColumns=True)
    any_rule_fires = greatest(*rules.firing_conditions(settings).values())
    in_open_window = col("clock") >= col("final_clock") - settings.window_millis
    with freeing_work_tables():
        history = with_history(
            by_arrival(rows, row_counts).set_aside(),
            final_clock=scans.group_max(col("ts")),
            final_seq=scans.group_max(col("seq")),
            new_readings=scans.group_sum(col("is_new").cast("int")),
        )
        runs = with_fault_runs(history, settings)
        scored = with_trailing_window(runs, settings.window_millis, ticks)
        relevant_rows = materialize(scored.filter(any_rule_fires | in_open_window))
    new_rows = relevant_rows.filter("is_new")
    # The last reading is stored in the series state and only becomes a tick once the next arrives.
    ticks = relevant_rows.filter(in_open_window & ~_is_last()).groupBy(
        *SERIES_KEYS, "clock"
    )
    return StepResult(
        alerts=rules.generate_reading_alerts(new_rows, settings),
        series=_build_series_updates(new_rows, series, settings),
        ticks=ticks.agg(moments.summarize("value").alias("part")),
    )


def filter_active_ticks(
    ticks: DataFrame, series: DataFrame, window_millis: int
) -> DataFrame:
    """Return the ticks still in the open windows of ``series``, merged per series and clock."""
    cutoffs = series.select(
        *SERIES_KEYS, (col("clock") - window_millis).alias("horizon")
    )
    active_ticks = ticks.join(cutoffs, list(SERIES_KEYS)).filter(
        col("clock") >= col("horizon")
    )
    return active_ticks.groupBy(*SERIES_KEYS, "clock").agg(
        moments.merge_summaries("part").alias("part")
    )


def get_latest_windows(series: DataFrame) -> DataFrame:
    """Return the site, ts and ``window`` of each series' last reading from the saved state."""
    window = struct(*(col(f"window_{name}").alias(name) for name in moments.FIELDS))
    return series.select(
        *SERIES_KEYS, "site", col("last_ts").alias("ts"), window.alias("window")
    )


def _is_last() -> Column:
    return col("seq") == col("final_seq")


def _build_series_updates(
    scored: DataFrame, previous_state: DataFrame, settings: DetectorSettings
) -> DataFrame:
    latest_state = struct(
        col("seq").alias("last_seq"),
        "site",
        col("ts").alias("last_ts"),
        col("value").alias("last_value"),
        "clock",
        *(col("window")[name].alias(f"window_{name}") for name in moments.FIELDS),
        "breach_run",
        "repeat_run",
    )
    increments = {"readings": when(_is_last(), col("new_readings"))}
    for pattern, condition in rules.firing_conditions(settings).items():
        increments[ALERT_COUNTERS[pattern]] = when(condition, 1).otherwise(0)
    return (
        scored.withColumns({"last": when(_is_last(), latest_state), **increments})
        .unionByName(
            previous_state.select(*SERIES_KEYS, *increments), allowMissingColumns=True
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in increments),
        )
        .filter(col("last").isNotNull())
        .select(*SERIES_KEYS, "last.*", *increments)
    )
