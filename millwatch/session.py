"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state has no watermark to expire it, so keep it on disk rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = (
        SparkSession.builder.appName("millwatch")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column expression dominates planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A micro-batch generates more classes than the default 100, and would recompile them all.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # A stream would otherwise leak the intermediate checkpoints of every micro-batch.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=STATE_STORE_CONFIG)
        .config(map=dict(config or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
