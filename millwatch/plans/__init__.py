"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory stores the tables in `millwatch.plans.dataset` as ``<name>.parquet``. "Now" is the
dataset's latest arrival time. Queries that run a job with persisted output write to a new working
directory under ``spark.checkpoint.dir``. Queries expressible in SQL have a simple DuckDB reference
implementation in ``sql/<query>.sql``, which the tests compare their results against.
"""
