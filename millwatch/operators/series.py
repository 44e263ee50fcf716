"""Per-reading series features: event-time clock, trailing window statistics and run lengths.

Readings are processed in arrival order, including late and duplicate ones. A reading's *clock* is
the running maximum timestamp of its series. Its *window* contains the reading itself and earlier
readings whose clock is at most ``window_millis`` behind its own, so a late reading evicts nothing
and expires together with the preceding reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from millwatch.functions import moments
from millwatch.functions.numbers import is_identical
from millwatch.primitives import scans
from millwatch.primitives.slices import SkewProfile, Slices, in_slices
from millwatch.primitives.trailing import (
    with_trailing_window_where,
    with_trailing_window,
)
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings

ARRIVAL_ORDER = ("seq",)
EVENT_ORDER = ("ts", "seq")

# Recurrences run in event-time order. Up to this many rows, a single task is faster than slicing.
_MAX_SEQUENTIAL_ROWS = 4_000_000


def by_arrival(readings: DataFrame, sizes: DataFrame | None = None) -> Slices:
    """Partition readings by series in arrival order. See `SkewProfile.of` for ``sizes``."""
    return in_slices(readings, SERIES_KEYS, ARRIVAL_ORDER, sizes)


def by_event_time(readings: DataFrame) -> Slices:
    """Partition readings by series in event-time order, breaking ties by arrival order."""
    return SkewProfile.of(readings, SERIES_KEYS, _MAX_SEQUENTIAL_ROWS).cut(
        readings, EVENT_ORDER
    )


def with_clock(series: Slices, **extra_scans: scans.Scan) -> Slices:
    """Add ``clock`` and any ``extra_scans`` in a single pass."""
    return series.scan(clock=scans.running_max(col("ts")), **extra_scans)


def with_history(series: Slices, **extra_scans: scans.Scan) -> Slices:
    """Add ``clock``, ``position``, ``previous_value`` and any ``extra_scans`` in a single pass."""
    previous_value = scans.lag(col("value"))
    return with_clock(
        series,
        position=scans.row_number(),
        previous_value=previous_value,
        **extra_scans,
    )


def repeats_previous() -> Column:
    """Return whether a `with_history` row repeats the previous value; null for the first row."""
    return is_identical(col("value"), col("previous_value"))


def with_run_lengths(series: Slices, **conditions: Column) -> Slices:
    """Add a column per condition that counts the consecutive readings satisfying it.

    ``series`` must come from `with_history`. An existing non-null length in a condition's column
    is preserved and later rows continue from it, which allows a run to resume from saved state.
    """
    position = col("position")
    start_scans = {}
    for name, condition in conditions.items():
        known_length = when(~condition.eqNullSafe(True), 0)
        if name in series.rows.columns:
            known_length = coalesce(name, known_length)
        start_scans[f"before_{name}"] = scans.running_last(position - known_length)
    lengths = {name: position - zeroifnull(f"before_{name}") for name in conditions}
    return series.scan(**start_scans).transform(
        lambda df: df.withColumns(lengths).drop(*start_scans)
    )


def with_fault_runs(series: Slices, settings: DetectorSettings) -> Slices:
    """Add ``breach_run`` and ``repeat_run`` to a ``series`` from `with_history`."""
    is_breach = col("value") > settings.overheat_threshold
    return with_run_lengths(series, breach_run=is_breach, repeat_run=repeats_previous())


def score(
    series: Slices,
    settings: DetectorSettings,
    predicate: Column | None = None,
    **extra_scans: scans.Scan,
) -> DataFrame:
    """Add the features used by the alert rules: both run lengths and the trailing window.

    ``predicate`` selects readings by run length, skipping the window computation for the rest.
    """
    with_runs = with_fault_runs(
        with_history(series.set_aside(), **extra_scans), settings
    )
    if predicate is None:
        return with_trailing_window(with_runs, settings.window_millis)
    return with_trailing_window_where(with_runs, settings.window_millis, predicate)


def compute_rolling_stats(
    readings: DataFrame, window_millis: int = DEFAULT_SETTINGS.window_millis
) -> DataFrame:
    """Add ``clock`` and the trailing window's count, mean, min, max and std_dev to each reading."""
    windowed = with_trailing_window(with_clock(by_arrival(readings)), window_millis)
    statistics = moments.statistics("window")
    return windowed.withColumns(statistics).select(
        *readings.columns, "clock", *statistics
    )


def compute_run_lengths(
    readings: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count consecutive threshold breaches and consecutive repeated values at each reading.

    Time gaps, late timestamps and site changes do not reset either run.
    """
    runs = with_fault_runs(with_history(by_arrival(readings)), settings)
    return runs.rows.select("seq", *SERIES_KEYS, "value", "breach_run", "repeat_run")


def find_late_readings(
    readings: DataFrame, window_millis: int = DEFAULT_SETTINGS.window_millis
) -> DataFrame:
    """Return out-of-order readings with the window statistics they were scored against."""
    late_millis = col("clock") - col("ts")
    return (
        compute_rolling_stats(readings, window_millis)
        .filter(col("ts") < col("clock"))
        .select(
            "seq",
            *SERIES_KEYS,
            "ts",
            "value",
            late_millis.alias("late_millis"),
            (late_millis > window_millis).alias("beyond_window"),
            col("count").alias("window_count"),
            col("mean").alias("window_mean"),
        )
    )
