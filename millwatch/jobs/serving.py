"""Query the live alert store or the alert history. Reads are safe during concurrent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import alert_feed
from millwatch.sources.alert_stores import open_store


def alert_page(
    spark: SparkSession,
    store: str,
    device_id: str | None = None,
    severity: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest stored alerts, optionally filtered by device and severity."""
    return open_store(spark, store).page(device_id, severity, limit)


def alert_pages(spark: SparkSession, store: str, requests_df: DataFrame) -> DataFrame:
    """Return the `alert_page` for each row of ``requests_df`` from the store's current snapshot."""
    return alert_feed.get_latest_pages(requests_df, open_store(spark, store).read())
