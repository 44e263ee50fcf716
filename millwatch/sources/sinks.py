"""Helpers for Spark's streaming file sink, whose commit log provides exactly-once appends.

Readers get the file list from the log, so neither readers nor writers list directories, and files
missing from the log are ignored. Each query therefore needs its own output directory.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from millwatch.sources.folders import Folder
from millwatch.sources.tables import empty_table


def file_sink(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Return a writer that appends a stream to the Parquet table at ``path``."""
    return (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed by a `file_sink`, or return an empty DataFrame if there are none."""
    if not Folder(spark, path).has("_spark_metadata"):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(str(path))
        .select(*StructType.fromDDL(schema).names)
    )


def micro_batch_id() -> Column:
    """Return a column containing each streaming row's micro-batch ID."""

    @arrow_udf("BIGINT")
    def get_batch_id(placeholder: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(placeholder))

    return get_batch_id(lit(True))
