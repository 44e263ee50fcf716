"""Detector tuning: backtests, scorecards and the impact of out-of-order delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from millwatch.functions.times import Instant
from millwatch.operators import rules
from millwatch.operators.dropouts import find_silent_intervals
from millwatch.operators.series import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    by_arrival,
    repeats_previous,
    score,
    with_history,
    with_run_lengths,
)
from millwatch.primitives import scans
from millwatch.primitives.slices import SkewProfile, Slices, in_slices
from millwatch.primitives.trailing import with_trailing_window
from millwatch.schemas import DROPOUT, FLATLINE, OVERHEAT, PATTERNS, SERIES_KEYS, SPIKE
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.workspace import materialize

Candidates = Mapping[int, DetectorSettings]


def parse_configs(
    configs: DataFrame,
) -> tuple[dict[int, DetectorSettings], dict[int, str]]:
    """Parse a manually maintained configuration table, using defaults for null values.

    Returns the valid settings and the validation errors, both keyed by config_id.
    """
    names = [setting.name for setting in fields(DetectorSettings)]
    valid_configs, errors = {}, {}
    for config in configs.collect():
        overrides = {name: config[name] for name in names if config[name] is not None}
        try:
            valid_configs[config.config_id] = DetectorSettings(**overrides)
        except ValueError as error:
            errors[config.config_id] = str(error)
    return valid_configs, errors


def backtest(readings: DataFrame, now: Instant, candidates: Candidates) -> DataFrame:
    """Count the alerts each candidate would have raised, and the affected series, per pattern.

    Computation is shared across candidates: one pass for run lengths, one for silent intervals and
    one per distinct window size. The run-length and window passes reuse the same shuffle.
    """
    config_ids = lit(sorted(candidates)).cast("ARRAY<BIGINT>")
    zero_counts = (
        readings.sparkSession.range(1)
        .select(
            explode(config_ids).alias("config_id"), lit(0).cast("long").alias("alerts")
        )
        .withColumn("pattern", explode(lit(list(PATTERNS))))
    )
    alert_counts = [zero_counts]
    if candidates:
        series = with_history(by_arrival(readings).set_aside())
        alert_counts.append(_count_run_alerts(series, candidates))
        for group in _group_candidates(candidates, "window_millis"):
            alert_counts.append(_count_spike_alerts(series, group))
        alert_counts.append(_count_dropout_alerts(readings, now, candidates))
    return (
        reduce(DataFrame.unionByName, alert_counts)
        .groupBy("config_id", "pattern")
        .agg(
            F.sum("alerts").alias("alerts"), count_if(col("alerts") > 0).alias("series")
        )
    )


def _group_candidates(candidates: Candidates, *setting_names: str) -> list[Candidates]:
    """Group candidates by the values of the named settings."""
    groups: dict[tuple, dict] = {}
    for config_id, settings in candidates.items():
        group_key = tuple(getattr(settings, name) for name in setting_names)
        groups.setdefault(group_key, {})[config_id] = settings
    return list(groups.values())


def _count_run_alerts(series: Slices, candidates: Candidates) -> DataFrame:
    thresholds = sorted(
        {settings.overheat_threshold for settings in candidates.values()}
    )
    breaches = {
        f"above_{i}": col("value") > threshold for i, threshold in enumerate(thresholds)
    }
    runs = with_run_lengths(series, repeat_run=repeats_previous(), **breaches).rows
    repeat_run, count_exprs = col("repeat_run"), {}
    for config_id, settings in candidates.items():
        breach_run = col(f"above_{thresholds.index(settings.overheat_threshold)}")
        count_exprs[config_id, OVERHEAT] = _count_firings(
            breach_run == settings.overheat_consecutive
        )
        count_exprs[config_id, FLATLINE] = _count_firings(
            repeat_run == settings.flatline_consecutive
        )
    return _aggregate_per_series(runs, count_exprs)


def _count_firings(condition: Column) -> Column:
    """Count the rows that satisfy a rule's ``condition``, including those with a null timestamp.

    Referencing ``ts`` makes the run-length pass read the same columns as the window passes, which
    Spark requires to reuse the shuffle.
    """
    return F.count(when(condition, zeroifnull("ts")))


def _count_spike_alerts(series: Slices, candidates: Candidates) -> DataFrame:
    windows = with_trailing_window(
        series, next(iter(candidates.values())).window_millis
    )
    count_exprs = {
        (config_id, SPIKE): count_if(
            rules.meets_spike_threshold(col("score"), settings.spike_std_devs)
        )
        for config_id, settings in candidates.items()
    }
    return _aggregate_per_series(
        windows.withColumn("score", rules.spike_score()), count_exprs
    )


def _count_dropout_alerts(
    readings: DataFrame, now: Instant, candidates: Candidates
) -> DataFrame:
    silent_intervals = find_silent_intervals(readings, now, *candidates.values())
    sweep_count = col("last_sweep") - col("first_sweep") + 1
    count_exprs = {}
    for config_id, settings in candidates.items():
        same_period = col("period") == settings.dropout_sweep_millis
        same_timeout = col("timeout") == settings.dropout_millis
        count_exprs[config_id, DROPOUT] = F.sum(
            when(same_period & same_timeout, sweep_count)
        )
    return _aggregate_per_series(silent_intervals, count_exprs)


def _aggregate_per_series(
    df: DataFrame, count_exprs: Mapping[tuple[int, str], Column]
) -> DataFrame:
    """Return one (config_id, pattern, alerts) row per series and aggregate expression."""
    count_structs = [
        struct(
            lit(config_id).cast("long").alias("config_id"),
            lit(pattern).alias("pattern"),
            count.alias("alerts"),
        )
        for (config_id, pattern), count in count_exprs.items()
    ]
    return (
        df.groupBy(*SERIES_KEYS)
        .agg(array(*count_structs).alias("tallies"))
        .select(inline("tallies"))
    )


def build_scorecard(alerts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute the fraction of inspected intervals with an alert, per verdict and pattern.

    This is the detection rate for fault verdicts and the false positive rate for 'normal'. An as-of
    lookup of each pattern's latest alert before the inspection ends avoids a range join.
    """
    inspection_ends = inspections.filter(col("verdict").isNotNull()).withColumnRenamed(
        "end_ts", "ts"
    )
    distinct_alerts = alerts.select(*SERIES_KEYS, "ts", "pattern").distinct()
    timeline = materialize(distinct_alerts).unionByName(
        inspection_ends, allowMissingColumns=True
    )
    latest_alert_scans = {
        name: scans.running_max(when(col("pattern") == name, col("ts")))
        for name in PATTERNS
    }
    flagged_counts = (
        count_if(col(name) >= col("start_ts")).alias(name) for name in PATTERNS
    )
    return (
        # Inspections have a null pattern and sort before alerts at the same ts: end_ts is exclusive.
        in_slices(timeline, SERIES_KEYS, ["ts", "pattern", "inspection_id"])
        .scan(**latest_alert_scans)
        .rows.filter(col("verdict").isNotNull())
        .groupBy("verdict")
        .agg(F.count("*").alias("inspections"), *flagged_counts)
        .unpivot(["verdict", "inspections"], list(PATTERNS), "pattern", "flagged")
        .select("verdict", "pattern", "inspections", "flagged")
        .withColumn("flagged_share", col("flagged") / col("inspections"))
    )


def find_order_sensitive_alerts(
    readings: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find alerts caused or suppressed by out-of-order delivery.

    ``fires_in`` is 'arrival' for alerts raised only in arrival order, and 'event_time' for alerts
    raised only in event-time order.
    """
    skew_profile = SkewProfile.of(readings, SERIES_KEYS)
    alert_keys = ["seq", "pattern", *SERIES_KEYS, "ts"]
    replays = [
        rules.evaluate_rules(
            score(skew_profile.cut(readings, order), settings), settings
        ).select(*alert_keys, "value", lit(name).alias("fires_in"))
        for name, order in [("arrival", ARRIVAL_ORDER), ("event_time", EVENT_ORDER)]
    ]
    return (
        reduce(DataFrame.unionByName, replays)
        .groupBy(*alert_keys)
        .agg(
            *(first(c).alias(c) for c in ("value", "fires_in")),
            F.count("*").alias("orders"),
        )
        .filter(col("orders") == 1)
        .drop("orders")
    )
