"""Queries for feed ingestion and data quality checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millwatch.jobs import loading
from millwatch.operators import cleaning, decoding, feed_quality, routing
from millwatch.plans.dataset import ReadingsDataset, table, table_path
from millwatch.schemas import READING_COLUMNS
from millwatch.sources.history import open_quarantine_table, open_readings_table
from millwatch.sources.tables import write_table
from millwatch.workspace import new_work_folder

_log = logging.getLogger(__name__)


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed messages and load them into a readings table."""
    work_dir = new_work_folder(spark, "decode")
    source_path = table_path(data_dir, "messages")
    return loading.load_messages(
        spark, source_path, f"{work_dir}/readings", f"{work_dir}/quarantine"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and return them with their reasons, omitting the payloads."""
    rejected = decoding.rejected(decoding.decode(table(spark, data_dir, "messages")))
    return write_table(rejected, new_work_folder(spark, "quarantine")).drop("payload")


def replay_quarantine(
    spark: SparkSession, data_dir: str, wider_filter: str = "telemetry/#"
) -> DataFrame:
    """Replay the quarantine with a wider topic filter and return every message's ``outcome``."""
    work_dir = new_work_folder(spark, "recovery")
    output_path = f"{work_dir}/readings"
    quarantine_path = f"{work_dir}/quarantine"
    loading.load_messages(
        spark, table_path(data_dir, "messages"), output_path, quarantine_path
    )
    loading.replay_quarantine(spark, quarantine_path, output_path, wider_filter)
    outcome = (
        when(col("reason").isNotNull(), "quarantined")
        .when(col("writer") == loading.RECOVERY, "recovered")
        .otherwise("loaded")
    )
    rejected = open_quarantine_table(spark, quarantine_path).read()
    combined = (
        open_readings_table(spark, output_path)
        .read_with_writer()
        .unionByName(rejected, True)
    )
    return combined.select(
        "seq", outcome.alias("outcome"), "reason", *READING_COLUMNS[1:]
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw readings and load them into a clean readings table."""
    work_dir = new_work_folder(spark, "normalize")
    source_path = table_path(data_dir, "readings")
    return loading.load_readings(
        spark, source_path, f"{work_dir}/readings", f"{work_dir}/quarantine"
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and count how many times each sample was sent."""
    return cleaning.deduplicate_readings(ReadingsDataset(spark, data_dir).clean)


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to matching subscriptions and log any invalid topic filters."""
    subscriptions = table(spark, data_dir, "subscriptions")
    for subscription in routing.find_invalid_subscriptions(subscriptions).collect():
        _log.warning("subscription %d has the invalid filter %r", *subscription)
    return routing.route_messages(table(spark, data_dir, "messages"), subscriptions)


def topic_payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers whose payloads conflict with their topics."""
    return decoding.count_topic_conflicts(
        decoding.decode(table(spark, data_dir, "messages"))
    )


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that account for at least 0.2% of all messages."""
    return routing.find_frequent_topics(table(spark, data_dir, "messages"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings repaired or dropped during cleaning for each device."""
    return feed_quality.count_quality_issues(ReadingsDataset(spark, data_dir).raw)


def sample_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' reporting interval and the number of samples lost in transit."""
    return feed_quality.estimate_missing_samples(ReadingsDataset(spark, data_dir).clean)


def clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's delivery delay and whether it would trigger false dropout alerts."""
    return feed_quality.compute_delivery_delays(ReadingsDataset(spark, data_dir).raw)
