"""DROPOUT alerts, which are triggered by a timeout rather than by a reading.

A series is silent when the timestamp of its last *arrival* is older than ``dropout_millis``, so
one very late reading can make an active series look silent. A series with no readings never alerts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    try_add,
    try_multiply,
)

from millwatch.functions.numbers import ceil_div, floor_div
from millwatch.functions.times import Instant, to_instant, is_older_than
from millwatch.operators.rules import build_dropout_alerts
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings

# Explode long silent intervals in pages, so that no single array has to hold all of their sweeps.
_SWEEPS_PER_PAGE = 10_000


def get_last_arrivals(readings: DataFrame) -> DataFrame:
    """Return the seq, site, value and ts of each series' last arrival."""
    # Including site in the grouping keys keeps the pass over all readings a plain hash aggregation.
    per_site = readings.groupBy(*SERIES_KEYS, "site").agg(
        F.max("seq").alias("seq"), *(max_by(c, "seq").alias(c) for c in ("value", "ts"))
    )
    last = F.max(struct("seq", "site", "value", "ts"))
    return (
        per_site.groupBy(*SERIES_KEYS)
        .agg(last.alias("last"))
        .select(*SERIES_KEYS, "last.*")
    )


def sweep_once(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one alert for each series that is silent as of ``now``."""
    silent = get_last_arrivals(readings).filter(
        is_older_than(col("ts"), settings.dropout_millis, now)
    )
    return build_dropout_alerts(silent.withColumn("ts", to_instant(now)), settings)


def find_silent_intervals(
    readings: DataFrame,
    now: Instant,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    *extra_settings: DetectorSettings,
) -> DataFrame:
    """Find the ranges of consecutive sweeps, through ``now``, in which a series is silent.

    Sweep n runs at n times ``dropout_sweep_millis`` and covers the readings that have arrived by
    then. Each row contains the series keys, site, ``first_sweep`` and ``last_sweep``. Any
    ``extra_settings`` are evaluated in the same pass; ``period`` and ``timeout`` identify the
    settings that a row belongs to.

    Readings are pre-aggregated to one row per series, site and sweep before the shuffle, so a
    task's rows per series scale with the time range covered, not with the sampling rate.
    """
    schedules = {
        (s.dropout_sweep_millis, s.dropout_millis) for s in (settings, *extra_settings)
    }
    seen_at = _first_sweep_time({period for period, _ in schedules})
    per_sweep = readings.groupBy(*SERIES_KEYS, "site", seen_at.alias("seen_at")).agg(
        F.max("seq").alias("seq"), max_by("ts", "seq").alias("ts")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("seen_at", "seq")
    last_arrivals = per_sweep.select(
        *SERIES_KEYS,
        "seen_at",
        lead("seen_at").over(series_window).alias("next_seen_at"),
        F.max(struct("seq", "site", "ts")).over(series_window).alias("last"),
    )
    stacked_schedules = stack(
        lit(len(schedules)),
        *(
            lit(millis).cast("long")
            for schedule in sorted(schedules)
            for millis in schedule
        ),
    )
    period = col("period")
    timeout = col("timeout")
    sweep, next_sweep = (
        ceil_div(col(name), period) for name in ("seen_at", "next_seen_at")
    )
    first_overdue = floor_div(try_add("last.ts", timeout), period) + 1
    return (
        last_arrivals.select("*", stacked_schedules.alias("period", "timeout"))
        .filter(is_older_than(col("last.ts"), timeout, now))
        .select(
            *SERIES_KEYS,
            "last.site",
            "period",
            "timeout",
            greatest(sweep, first_overdue).alias("first_sweep"),
            least(next_sweep - 1, floor_div(to_instant(now), period)).alias(
                "last_sweep"
            ),
        )
        .filter(col("first_sweep") <= col("last_sweep"))
    )


def replay_sweeps(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay every sweep through ``now``, returning one alert per silent series per sweep."""
    return explode_sweep_alerts(
        find_silent_intervals(readings, now, settings), settings
    )


def explode_sweep_alerts(intervals: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Explode the output of `find_silent_intervals` into one alert per sweep."""
    page = col("page")
    last_sweep = col("last_sweep")
    pages = sequence("first_sweep", last_sweep, lit(_SWEEPS_PER_PAGE))
    page_sweeps = sequence(page, least(page + (_SWEEPS_PER_PAGE - 1), last_sweep))
    sweeps = (
        intervals.withColumn("page", explode(pages))
        .withColumn("sweep", explode(page_sweeps))
        .withColumn("ts", col("sweep") * settings.dropout_sweep_millis)
    )
    return build_dropout_alerts(sweeps, settings)


def _first_sweep_time(periods: Iterable[int]) -> Column:
    """Return the earliest sweep time at or after a reading's arrival, across all ``periods``.

    No sweep runs between the arrival and this time, so it can replace the arrival time.
    Falls back to the arrival time if every candidate sweep time overflows 64 bits.
    """
    arrival = col("arrival_ts")
    times = (
        try_multiply(ceil_div(arrival, period), lit(period))
        for period in sorted(periods)
    )
    return coalesce(reduce(least, times), arrival)
