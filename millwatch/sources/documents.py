"""Read and write alerts as JSON Lines, the wire format of document stores and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from millwatch.schemas import ALERT_COLUMNS, column_names

# Alert document fields, in the same order as the alert columns.
DOCUMENT_SCHEMA = (
    "alertId STRING, deviceId STRING, site STRING, metric STRING, pattern STRING, "
    "severity STRING, triggerValue DOUBLE, threshold DOUBLE, consecutiveCount INT, "
    "windowMean DOUBLE, ts BIGINT"
)


def write_documents(alerts: DataFrame, path: str) -> None:
    """Write one JSON line per alert to a new directory. NaN and infinities become strings."""
    alerts.select(*ALERT_COLUMNS).toDF(*column_names(DOCUMENT_SCHEMA)).write.json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read alerts, keeping each raw line in ``document``. Malformed lines raise an error."""
    parsed = from_json("value", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    lines = spark.read.text(path).select(inline(array(parsed)), "value")
    return lines.toDF(*ALERT_COLUMNS, "document")
