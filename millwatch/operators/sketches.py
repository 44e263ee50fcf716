"""Approximate fleet-wide statistics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from millwatch.functions.times import MINUTE, floor_to
from millwatch.schemas import SERIES_KEYS

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1%.
_HLL_LOG_REGISTERS = 13


def estimate_value_quantiles(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 per site and metric as observed values within ``rank_error``."""
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return readings.groupBy("site", "metric").agg(
        count("*").alias("readings"),
        *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def build_series_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog ``sketch`` of series per site and arrival minute."""
    return readings.groupBy(
        "site", floor_to(col("arrival_ts"), MINUTE).alias("minute_ts")
    ).agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64(*SERIES_KEYS), _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_distinct_series(sketches: DataFrame) -> DataFrame:
    """Estimate distinct series counts by rolling up the output of `build_series_sketches`.

    ``depth`` is 2 for site and minute rows, 1 for site totals and 0 for the fleet total.
    """
    return (
        sketches.rollup("site", "minute_ts")
        .agg(
            (2 - bit_count(grouping_id())).alias("depth"),
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("series"),
        )
        .select("depth", "site", "minute_ts", "readings", "series")
    )
