"""Helpers that influence Spark's query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_computed(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate the expression only once per row.

    Predicate pushdown inlines a column's expression wherever a downstream filter references it.
    It cannot push through a generator, so one is used as an optimization barrier.
    """
    return rows.withColumn(name, costly).withColumn(name, explode_outer(array(name)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few tasks for the cores, ahead of expensive per-row work.

    Spark divides a small input into one split per core, but a Parquet row group is read by a single
    split. Unless there are more splits than cores, effective parallelism is therefore taken to be
    at most the file count.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = rows.rdd.getNumPartitions()
    if tasks <= cores:
        tasks = min(tasks, len(rows.inputFiles()) or tasks)
    return rows if 2 * tasks > cores else rows.repartition(cores)
