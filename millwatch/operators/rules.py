"""Evaluate alert rules and build the resulting alert records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, when

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON, is_finite, round_half_up
from millwatch.schemas import (
    ALERT_COLUMNS,
    DROPOUT,
    FLATLINE,
    OVERHEAT,
    SEVERITY_BY_PATTERN,
    SPIKE,
)
from millwatch.settings import DetectorSettings

READING_PATTERNS = (OVERHEAT, FLATLINE, SPIKE)

# With fewer readings, a window's standard deviation is too unreliable for SPIKE to fire.
SPIKE_MIN_READINGS = 5


def spike_score() -> Column:
    """Return the z-score of ``value`` within ``window``, or null if it cannot be computed reliably.

    The window includes the reading itself, so the score is at most sqrt(count - 1).
    """
    window = col("window")
    std_dev = moments.std_dev("window")
    is_scorable = (
        (window["count"] >= SPIKE_MIN_READINGS)
        & (std_dev > EPSILON)
        & is_finite(std_dev)
    )
    return when(is_scorable, (col("value") - window["mean"]) / std_dev)


def meets_spike_threshold(score: Column, std_devs: float) -> Column:
    """Return whether a `spike_score` is at least ``std_devs``, allowing for rounding error."""
    return score >= std_devs - EPSILON


def firing_conditions(settings: DetectorSettings) -> dict[str, Column]:
    """Return the condition under which each pattern fires on a scored reading.

    OVERHEAT and FLATLINE fire once per run, so a persistent fault does not cause an alert flood.
    """
    return {
        OVERHEAT: col("breach_run") == settings.overheat_consecutive,
        FLATLINE: col("repeat_run") == settings.flatline_consecutive,
        SPIKE: meets_spike_threshold(spike_score(), settings.spike_std_devs),
    }


def evaluate_rules(
    scored: DataFrame,
    settings: DetectorSettings,
    patterns: Sequence[str] = READING_PATTERNS,
) -> DataFrame:
    """Return one row per scored reading and ``pattern`` that fires on it."""
    conditions = firing_conditions(settings)
    fired_patterns = array(
        *(when(conditions[pattern], pattern) for pattern in patterns)
    )
    return scored.withColumn("pattern", explode(fired_patterns)).filter(
        col("pattern").isNotNull()
    )


def generate_reading_alerts(
    scored: DataFrame,
    settings: DetectorSettings,
    patterns: Sequence[str] = READING_PATTERNS,
) -> DataFrame:
    """Generate alerts from scored readings, each with the ``seq`` of its triggering reading."""
    return format_fired_alerts(evaluate_rules(scored, settings, patterns), settings)


def format_fired_alerts(fired: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Format readings that have a ``window`` and a fired ``pattern`` as alerts, keeping ``seq``."""
    pattern = col("pattern")
    window = col("window")
    threshold = (
        when(pattern == OVERHEAT, float(settings.overheat_threshold))
        .when(pattern == FLATLINE, col("value"))
        .otherwise(window["mean"] + settings.spike_std_devs * moments.std_dev("window"))
    )
    consecutive_count = (
        when(pattern == OVERHEAT, settings.overheat_consecutive)
        .when(pattern == FLATLINE, settings.flatline_consecutive)
        .otherwise(1)
    )
    fields = _alert_fields(
        pattern, col("value"), threshold, consecutive_count, window["mean"]
    )
    return fired.withColumns(fields).select(*ALERT_COLUMNS, "seq")


def build_dropout_alerts(
    silent_series: DataFrame, settings: DetectorSettings
) -> DataFrame:
    """Build a DROPOUT alert from each row of device_id, site, metric and sweep ``ts``."""
    zero = lit(0.0)
    timeout = lit(float(settings.dropout_millis))
    fields = _alert_fields(lit(DROPOUT), zero, timeout, lit(0), zero)
    return silent_series.withColumns(fields).select(*ALERT_COLUMNS)


def alert_id(pattern: Column) -> Column:
    """Build the ID device_id:pattern:ts. It omits the metric, so never use it as a deduplication key."""
    return concat_ws(":", "device_id", pattern, col("ts").cast("string"))


def severity_of(pattern: Column) -> Column:
    """Return the severity for a pattern, or null if the pattern is unknown."""
    return coalesce(
        *(when(pattern == name, level) for name, level in SEVERITY_BY_PATTERN.items())
    )


def _alert_fields(
    pattern: Column,
    trigger_value: Column,
    threshold: Column,
    consecutive_count: Column,
    mean: Column,
) -> dict[str, Column]:
    return {
        "alert_id": alert_id(pattern),
        "pattern": pattern,
        "severity": severity_of(pattern),
        "trigger_value": round_half_up(trigger_value),
        "threshold": round_half_up(threshold),
        "consecutive_count": consecutive_count.cast("int"),
        "window_mean": round_half_up(mean),
    }
