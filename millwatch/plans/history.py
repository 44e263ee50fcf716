"""Queries that store, serve and analyze the alert history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from millwatch.jobs import upkeep
from millwatch.operators import (
    alert_feed,
    alert_reports,
    causes,
    incidents,
    notifications,
)
from millwatch.plans.dataset import table
from millwatch.schemas import DROPOUT
from millwatch.sources.documents import read_documents, write_documents
from millwatch.sources.history import AlertHistory
from millwatch.sources.live_store import DEFAULT_CAPACITY, LiveAlerts
from millwatch.sources.tables import write_table
from millwatch.workspace import new_work_folder

# 2025-03-04 00:00:00 UTC.
_DEFAULT_RETENTION_CUTOFF_MILLIS = 1_741_046_400_000


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history in two appends: reading alerts, then dropout alerts."""
    alerts = table(spark, data_dir, "alert_log")
    is_dropout = col("pattern") == DROPOUT
    history = AlertHistory(spark, new_work_folder(spark, "history"))
    history.append(alerts.filter(~is_dropout))
    history.append(alerts.filter(is_dropout))
    return history.read()


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the alert log as JSON documents and read them back."""
    path = new_work_folder(spark, "documents")
    write_documents(table(spark, data_dir, "alert_log"), path)
    return read_documents(spark, path)


def alert_retention(
    spark: SparkSession, data_dir: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Load the alert log into a live store and retain the latest ``capacity`` alerts."""
    store_path = new_work_folder(spark, "live-alerts")
    LiveAlerts(spark, store_path, capacity).append(table(spark, data_dir, "alert_log"))
    return upkeep.trim_live_alerts(spark, store_path, capacity)


def compact_alert_history(
    spark: SparkSession,
    data_dir: str,
    expire_before: int = _DEFAULT_RETENTION_CUTOFF_MILLIS,
    writes: int = 4,
) -> DataFrame:
    """Compact a history built from several appends and return it with the lifetime alert count."""
    alerts = table(spark, data_dir, "alert_log")
    store_path = new_work_folder(spark, "history")
    history = AlertHistory(spark, store_path)
    for bucket in range(writes):
        history.append(alerts.filter(pmod(xxhash64("alert_id"), lit(writes)) == bucket))
    upkeep.compact_history(spark, store_path, expire_before)
    return history.read().withColumn(
        "alerts_fired", lit(history.alerts_fired()).cast("long")
    )


def filter_alerts(
    spark: SparkSession,
    data_dir: str,
    device_id: str | None = "turbine-0",
    severity: str | None = "critical",
) -> DataFrame:
    """Filter the full alert history by device and severity."""
    return alert_feed.matching(table(spark, data_dir, "alert_log"), device_id, severity)


def newest_alerts(
    spark: SparkSession,
    data_dir: str,
    device_id: str | None = None,
    severity: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the first page of the alert feed."""
    return alert_feed.get_recent_alerts(
        table(spark, data_dir, "alert_log"), device_id, severity, limit
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert page for each feed request as of its request time."""
    requests = table(spark, data_dir, "alert_requests")
    return alert_feed.get_pages_as_of_request(
        requests, table(spark, data_dir, "alert_log")
    )


def audit_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts that violate each protocol rule and write them out for review."""
    alerts = table(spark, data_dir, "alert_log")
    violations = write_table(
        alert_reports.find_violations(alerts), new_work_folder(spark, "violations")
    )
    return alert_reports.summarize_audit(alerts, violations)


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by day, site and pattern, with subtotals and a grand total."""
    return alert_reports.build_daily_rollup(table(spark, data_dir, "alert_log"))


def noisiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five devices by alert count at each site."""
    return alert_reports.rank_noisiest_devices(table(spark, data_dir, "alert_log"))


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and how soon one alert pattern follows another on a device."""
    return alert_reports.summarize_escalations(table(spark, data_dir, "alert_log"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's alert bursts into incidents."""
    return incidents.build_incidents(table(spark, data_dir, "alert_log"))


def alert_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a site's alert rate exceeded what its operators could handle."""
    return incidents.detect_alert_floods(table(spark, data_dir, "alert_log"))


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage count, downtime, MTTR and MTBF per device."""
    return incidents.compute_reliability(table(spark, data_dir, "alert_log"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to at most one every five minutes per series and pattern."""
    return notifications.throttle_alerts(table(spark, data_dir, "alert_log"))


def cofailure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices that repeatedly drop out together."""
    return causes.find_cofailure_groups(table(spark, data_dir, "alert_log"))


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the devices in each site-wide alert burst by likelihood of being the root cause."""
    return causes.rank_root_causes(table(spark, data_dir, "alert_log"))
