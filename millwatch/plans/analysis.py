"""Queries for transforming time series and detecting anomalies that the alert rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs import upkeep
from millwatch.jobs.progress import get_seq_boundaries
from millwatch.operators import anomalies, baselines, signals, similarity
from millwatch.plans.dataset import ReadingsDataset, table, table_path
from millwatch.sources.tables import write_table
from millwatch.workspace import new_work_folder


def minute_rollup(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Build the per-minute summary table incrementally in ``loads`` batches."""
    path = new_work_folder(spark, "minutes")
    source = table_path(data_dir, "readings")
    for through_seq in [
        *get_seq_boundaries(ReadingsDataset(spark, data_dir).raw, loads),
        None,
    ]:
        summaries = upkeep.roll_up_minutes(spark, source, path, through_seq)
    return summaries


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series onto a five-second grid."""
    return signals.resample(ReadingsDataset(spark, data_dir).clean)


def smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the exponential moving average of its series."""
    return signals.smooth(ReadingsDataset(spark, data_dir).clean)


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature reading to the device's latest current and vibration values."""
    return signals.align(ReadingsDataset(spark, data_dir).clean)


def deadband_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an archive table containing only significant changes and heartbeats."""
    retained_readings = signals.apply_deadband(ReadingsDataset(spark, data_dir).clean)
    return write_table(retained_readings, new_work_folder(spark, "archive"))


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each device's metrics."""
    return signals.compute_correlations(ReadingsDataset(spark, data_dir).clean)


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are outliers relative to their peers at the same site."""
    return anomalies.detect_peer_outliers(ReadingsDataset(spark, data_dir).clean)


def time_to_overheat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes whose temperature trend would reach the threshold within five minutes."""
    return anomalies.predict_limit_breaches(ReadingsDataset(spark, data_dir).clean)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts that are too gradual or too small for the spike rule."""
    return anomalies.detect_drift(ReadingsDataset(spark, data_dir).clean)


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into segments with a stable level."""
    return anomalies.segment_series(ReadingsDataset(spark, data_dir).clean)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline level and spread of each series using sigma clipping."""
    return baselines.sigma_clip(ReadingsDataset(spark, data_dir).clean)


def similar_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar minutes on other devices for each confirmed overheat."""
    inspections = table(spark, data_dir, "inspections")
    return similarity.find_similar_minutes(
        ReadingsDataset(spark, data_dir).clean, inspections
    )
