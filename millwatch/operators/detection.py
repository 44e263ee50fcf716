"""Batch fault detection on cleaned readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from millwatch.functions.times import Instant
from millwatch.operators.dropouts import replay_sweeps
from millwatch.operators.rules import (
    READING_PATTERNS,
    firing_conditions,
    generate_reading_alerts,
)
from millwatch.operators.series import by_arrival, score
from millwatch.schemas import SPIKE
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def detect_patterns(
    readings: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    patterns: Sequence[str] = READING_PATTERNS,
) -> DataFrame:
    """Return OVERHEAT, FLATLINE and SPIKE alerts, each with its triggering reading's ``seq``."""
    # Only SPIKE needs statistics for every window; the others just report the mean when they fire.
    conditions = firing_conditions(settings)
    score_filter = (
        None
        if SPIKE in patterns
        else reduce(or_, (conditions[name] for name in patterns))
    )
    return generate_reading_alerts(
        score(by_arrival(readings), settings, score_filter), settings, patterns
    )


def detect(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return alerts for all four patterns, replaying dropout sweeps through ``now``."""
    reading_alerts = detect_patterns(readings, settings).drop("seq")
    return reading_alerts.unionByName(replay_sweeps(readings, now, settings))
