"""Tests that the number of rows sorted per task stays bounded as the table grows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from millwatch.operators.series import by_arrival, by_event_time


@pytest.mark.parametrize("in_order", [by_arrival, by_event_time])
def test_partition_sizes_stay_bounded_for_large_input(spark, in_order):
    readings = spark.range(12_000_000).selectExpr(
        "IF(id % 10 = 0, -1, id % 4001) AS device_id",
        "0 AS metric",
        "id AS seq",
        "id AS ts",
    )
    partitioned_df = in_order(readings).distributed_rows()
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 12_000_000 and max(sizes) < 500_000
