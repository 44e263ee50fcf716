"""Queries for rolling statistics, run lengths and alert detection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs import detecting
from millwatch.jobs.progress import get_seq_boundaries
from millwatch.operators import dropouts, episodes, series, tuning
from millwatch.operators.detection import detect, detect_patterns
from millwatch.operators.signals import SAMPLE_COLUMNS
from millwatch.plans.dataset import ReadingsDataset, table, table_path
from millwatch.schemas import FLATLINE, OVERHEAT, SPIKE
from millwatch.sources.history import AlertHistory
from millwatch.workspace import new_work_folder

_log = logging.getLogger(__name__)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-minute count, mean and standard deviation at each reading."""
    windows = series.compute_rolling_stats(ReadingsDataset(spark, data_dir).clean)
    return windows.select(*SAMPLE_COLUMNS, "count", "mean", "std_dev")


def rolling_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-minute minimum and maximum at each reading."""
    windows = series.compute_rolling_stats(ReadingsDataset(spark, data_dir).clean)
    return windows.select(*SAMPLE_COLUMNS, "min", "max")


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive threshold breaches and consecutive repeated values at each reading."""
    return series.compute_run_lengths(ReadingsDataset(spark, data_dir).clean)


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that arrived after one with a later timestamp in the same series."""
    return series.find_late_readings(ReadingsDataset(spark, data_dir).clean)


def overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on the third consecutive reading above 100."""
    return detect_patterns(ReadingsDataset(spark, data_dir).clean, patterns=[OVERHEAT])


def flatline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on the eleventh consecutive reading with the same value."""
    return detect_patterns(ReadingsDataset(spark, data_dir).clean, patterns=[FLATLINE])


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each reading at least four standard deviations above its window mean."""
    return detect_patterns(ReadingsDataset(spark, data_dir).clean, patterns=[SPIKE])


def dropout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each series that has stopped reporting as of the latest arrival."""
    dataset = ReadingsDataset(spark, data_dir)
    return dropouts.sweep_once(dataset.clean, dataset.now)


def dropout_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a ten-second sweep finds that a series has stopped reporting."""
    dataset = ReadingsDataset(spark, data_dir)
    return dropouts.replay_sweeps(dataset.clean, dataset.now)


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch detector for all four patterns and return the alert table it writes."""
    work_dir = new_work_folder(spark, "detect")
    source = table_path(data_dir, "readings")
    return detecting.detect_table(
        spark, source, f"{work_dir}/alerts", f"{work_dir}/quarantine"
    )


def backfill_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the alert history from the alert log, then backfill it from the raw messages."""
    work_dir = new_work_folder(spark, "backfill")
    source = table_path(data_dir, "messages")
    AlertHistory(spark, f"{work_dir}/history").append(
        table(spark, data_dir, "alert_log")
    )
    history = detecting.backfill(
        spark, source, f"{work_dir}/history", f"{work_dir}/quarantine"
    )
    return history.drop("alert_date")


def resume_detection(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Run incremental detection in ``runs`` batches and return the final state of each series."""
    work_dir = new_work_folder(spark, "resume")
    source = table_path(data_dir, "readings")
    for through_seq in [
        *get_seq_boundaries(ReadingsDataset(spark, data_dir).raw, runs),
        None,
    ]:
        state = detecting.detect_new(
            spark, source, f"{work_dir}/history", f"{work_dir}/state", through_seq
        )
    return state.drop("clock")


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time range of each sustained overheat episode."""
    return episodes.find_overheat_episodes(ReadingsDataset(spark, data_dir).clean)


def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time range of each flatline (stuck sensor) episode."""
    return episodes.find_flatline_episodes(ReadingsDataset(spark, data_dir).clean)


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all of a device's metrics in the minute before and after each overheat alert."""
    return episodes.summarize_overheat_context(ReadingsDataset(spark, data_dir).clean)


def event_time_alert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts caused or suppressed by out-of-order delivery."""
    return tuning.find_order_sensitive_alerts(ReadingsDataset(spark, data_dir).clean)


def backtest_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each configuration would raise. Invalid configs are logged and skipped."""
    candidates, errors = tuning.parse_configs(
        table(spark, data_dir, "detector_configs")
    )
    for config_id, error in errors.items():
        _log.warning("skipping configuration %d: %s", config_id, error)
    dataset = ReadingsDataset(spark, data_dir)
    return tuning.backtest(dataset.clean, dataset.now, candidates)


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's alert rate over inspected intervals, grouped by technician verdict."""
    dataset = ReadingsDataset(spark, data_dir)
    alerts = detect(dataset.clean, dataset.now)
    return tuning.build_scorecard(alerts, table(spark, data_dir, "inspections"))
