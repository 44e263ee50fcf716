"""Data quality metrics for each device's feed: invalid rows, missing samples and clock skew."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import ceil_div
from millwatch.functions.text import is_blank
from millwatch.operators.cleaning import is_valid_reading, cleaning_expressions
from millwatch.operators.series import EVENT_ORDER
from millwatch.primitives import scans
from millwatch.primitives.quantiles import cumulative_histogram, value_at_rank
from millwatch.primitives.slices import SkewProfile
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings


def count_quality_issues(raw: DataFrame) -> DataFrame:
    """Count, per device, the raw rows with each issue that cleaning silently repairs or drops."""
    issue_checks = {
        "blank_device": is_blank(col("device_id")),
        "blank_site": is_blank(col("site")),
        "blank_metric": is_blank(col("metric")),
        "null_value": col("value").isNull(),
        "non_finite": ~is_valid_reading(),
        "missing_ts": zeroifnull("ts") <= 0,
    }
    has_issue = reduce(operator.or_, map(col, issue_checks))
    return (
        raw.withColumns(
            {**issue_checks, "device_id": cleaning_expressions()["device_id"]}
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            *(count_if(issue).alias(issue) for issue in issue_checks),
            (count_if(~has_issue) / count("*")).alias("clean_share"),
        )
    )


def estimate_missing_samples(
    readings: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    min_gaps: int = 10,
) -> DataFrame:
    """Estimate each series' sampling period (its median gap) and number of missing samples.

    Gaps longer than ``dropout_millis`` are treated as outages rather than missing samples.
    """
    skew_profile = SkewProfile.of(readings, SERIES_KEYS)
    gap = col("gap")
    gap_count = col("copies")
    period = col("period_millis")
    gaps = (
        skew_profile.cut(readings, EVENT_ORDER)
        .scan(previous_ts=scans.lag(col("ts")))
        .rows.withColumn("gap", col("ts") - col("previous_ts"))
        .filter(gap > 0)
    )
    median = scans.group_max(value_at_rank(gap, ceil_div(col("group_size"), 2)))
    missing_per_gap = greatest(floor(gap / period + 0.5) - 1, lit(0))
    missing = F.sum(
        when(gap <= settings.dropout_millis, missing_per_gap * gap_count).otherwise(0)
    )
    return (
        cumulative_histogram(gaps, skew_profile, "gap")
        .scan(period_millis=median)
        .rows.filter(col("group_size") >= min_gaps)
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.sum(gap_count) + 1).alias("samples"),
            F.max(period).alias("period_millis"),
            missing.alias("missing"),
        )
        .withColumn("loss_share", col("missing") / (col("missing") + col("samples")))
    )


def compute_delivery_delays(
    raw: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact percentiles of delivery delay (arrival time minus event time) per device.

    A device whose median delay exceeds ``dropout_millis`` looks silent even though it is reporting.
    """
    delay = col("delay")
    group_size = col("group_size")
    delays = raw.filter(col("ts") > 0).select(
        cleaning_expressions()["device_id"].alias("device_id"),
        (col("arrival_ts") - col("ts")).alias("delay"),
    )
    return (
        cumulative_histogram(delays, SkewProfile.of(delays, ["device_id"]), "delay")
        .rows.groupBy("device_id")
        .agg(
            F.sum("copies").alias("readings"),
            F.min(delay).alias("min_delay"),
            F.max(value_at_rank(delay, ceil_div(group_size, 2))).alias("median_delay"),
            F.max(value_at_rank(delay, ceil_div(group_size * 95, 100))).alias(
                "p95_delay"
            ),
            F.max(delay).alias("max_delay"),
        )
        .withColumn("looks_silent", col("median_delay") > settings.dropout_millis)
    )
