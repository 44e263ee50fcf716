"""Helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table and apply `enforce_schema`."""
    return enforce_schema(spark.read.parquet(path), schema, path)


def enforce_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select only the columns in ``schema``, raising ValueError on missing columns or wrong types.

    Spark would otherwise read a missing column as nulls, and cleaning would mask the problem.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError(f"{source_name}: {'; '.join(errors)}")
    return df.select(*expected_types)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(1).limit(0).selectExpr(*null_exprs)
