"""Queries for fleet state and monitoring service status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millwatch.jobs import upkeep
from millwatch.operators import devices, episodes, sketches, status
from millwatch.operators.detection import detect
from millwatch.plans.dataset import ReadingsDataset, table, table_path
from millwatch.schemas import TEMPERATURE
from millwatch.sources.committed import SnapshotTable
from millwatch.sources.history import AlertHistory
from millwatch.sources.tables import write_table
from millwatch.workspace import materialize, new_work_folder


def device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current window statistics and stale flag for each series."""
    dataset = ReadingsDataset(spark, data_dir)
    return devices.cast_to_served_schema(
        devices.compute_current_stats(dataset.clean, dataset.now)
    )


def list_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted device list for the whole fleet."""
    return devices.build_device_list(device_stats(spark, data_dir))


def devices_by_site(
    spark: SparkSession, data_dir: str, site: str | None = "foundry-0"
) -> DataFrame:
    """Return the sorted device list for one site."""
    return devices.build_device_list(device_stats(spark, data_dir), site)


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known statistics for series that are currently stale."""
    return device_stats(spark, data_dir).filter("stale")


def series_stats(
    spark: SparkSession,
    data_dir: str,
    device_id: str = "turbine-0",
    metric: str = TEMPERATURE,
) -> DataFrame:
    """Return the current window statistics for one series."""
    dataset = ReadingsDataset(spark, data_dir)
    stats = devices.compute_series_stats(dataset.raw, dataset.now, device_id, metric)
    return devices.cast_to_served_schema(stats)


def stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each statistics request as of its request time."""
    requests = table(spark, data_dir, "stats_requests")
    responses = devices.get_stats_as_of_request(
        requests, ReadingsDataset(spark, data_dir).clean
    )
    return devices.cast_to_served_schema(responses)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and its age for each series."""
    dataset = ReadingsDataset(spark, data_dir)
    return devices.get_latest_readings(dataset.clean, dataset.now)


def site_wallboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wallboard summary row per site."""
    return devices.summarize_sites(latest_reading(spark, data_dir))


def merge_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a device table with the latest snapshots, then refresh it from the readings."""
    path = new_work_folder(spark, "devices")
    snapshots = devices.get_latest_snapshots(table(spark, data_dir, "stats_snapshots"))
    device_table = SnapshotTable(spark, path, upkeep.DEVICE_TABLE)
    seed_columns = {"count": col("count").cast("long"), "merge_action": lit("inserted")}
    device_table.replace(
        snapshots.withColumns(seed_columns), device_table.next_commit()
    )
    merged = upkeep.refresh_device_table(spark, table_path(data_dir, "readings"), path)
    return devices.cast_to_served_schema(merged)


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each series was assigned to each site."""
    return episodes.build_site_history(ReadingsDataset(spark, data_dir).clean)


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outage, with its start and recovery times."""
    dataset = ReadingsDataset(spark, data_dir)
    return episodes.find_outages(dataset.clean, dataset.now)


def series_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time each series was reporting."""
    dataset = ReadingsDataset(spark, data_dir)
    return episodes.compute_availability(dataset.clean, dataset.now)


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per ten-second bucket, with the running total and lifetime rate."""
    return status.compute_ingest_rate(ReadingsDataset(spark, data_dir).raw)


def active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, new and cumulative series counts per minute."""
    return status.compute_series_growth(ReadingsDataset(spark, data_dir).clean)


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series per site and minute, per site and overall from stored sketches."""
    minute_sketches = sketches.build_series_sketches(
        ReadingsDataset(spark, data_dir).clean
    )
    return sketches.estimate_distinct_series(
        write_table(minute_sketches, new_work_folder(spark, "sketches"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value percentiles per site and metric to help choose thresholds."""
    return sketches.estimate_value_quantiles(ReadingsDataset(spark, data_dir).clean)


def processor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service status as a single row."""
    dataset = ReadingsDataset(spark, data_dir)
    return status.summary(
        dataset.raw, detect(dataset.clean, dataset.now), AlertHistory.NAME
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all current dashboard data."""
    dataset = ReadingsDataset(spark, data_dir)
    alerts = materialize(detect(dataset.clean, dataset.now))
    counters = status.summary(dataset.raw, alerts, AlertHistory.NAME)
    return status.build_dashboard(counters, device_stats(spark, data_dir), alerts)
