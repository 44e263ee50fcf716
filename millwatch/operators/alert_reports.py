"""Alert history reports. Stored alerts may be duplicated or hand-edited; all rows are counted."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import floor_div
from millwatch.functions.text import ascii_upper
from millwatch.functions.times import MINUTE, utc_date
from millwatch.operators.rules import alert_id, severity_of
from millwatch.primitives.joins import join_aggregates
from millwatch.schemas import ALERT_COLUMNS, CRITICAL, OVERHEAT, PATTERNS, SPIKE


def normalize_alerts(alerts: DataFrame) -> DataFrame:
    """Convert pattern and severity to upper case, matching the detector's output."""
    return alerts.withColumns(
        {name: ascii_upper(col(name)) for name in ("pattern", "severity")}
    )


def build_daily_rollup(alerts: DataFrame) -> DataFrame:
    """Count alerts by day, site and pattern (``depth`` 3), with subtotals and a grand total (0)."""
    dimensions = ["alert_date", "site", "pattern"]
    per_device = (
        normalize_alerts(alerts)
        .withColumn("alert_date", utc_date(col("ts")))
        .groupBy(*dimensions, "device_id")
        .agg(
            count("*").alias("alerts"),
            count_if(col("severity") == CRITICAL).alias("critical_alerts"),
        )
    )
    aggregates = [
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("alerts", "critical_alerts")
        ),
        count_distinct("device_id").alias("devices"),
    ]
    subtotals = per_device.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg((len(dimensions) - bit_count(grouping_id())).alias("depth"), *aggregates)
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    grand_total = per_device.agg(lit(0).alias("depth"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *dimensions, "alerts", "critical_alerts", "devices"
    )


def rank_noisiest_devices(alerts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each site's ``top_n`` devices by alert count, with their share of its alerts."""
    rank_window = Window.partitionBy("site").orderBy(desc("alerts"), "device_id")
    per_device = alerts.groupBy("site", "device_id").agg(count("*").alias("alerts"))
    per_site = per_device.groupBy("site").agg(F.sum("alerts").alias("site_alerts"))
    return (
        per_device.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("running_alerts", F.sum("alerts").over(rank_window))
        .join(per_site, "site")
        .select(
            "site",
            "position",
            "device_id",
            "alerts",
            (col("alerts") / col("site_alerts")).alias("share"),
            (col("running_alerts") / col("site_alerts")).alias("running_share"),
        )
    )


def summarize_escalations(
    alerts: DataFrame, horizon_millis: int = 10 * MINUTE
) -> DataFrame:
    """Report how often and how soon each pattern follows each other pattern on the same device.

    Alerts are aggregated per device and millisecond, then bucketed into horizon-length blocks.
    The lookahead window covers one block plus only each pattern's first alert in the next block.
    """
    ts, pattern = col("ts"), col("pattern")
    alert_counts = (
        normalize_alerts(alerts)
        .filter(pattern.isin(*PATTERNS))
        .groupBy(
            "device_id", floor_div(ts, horizon_millis).alias("block"), "pattern", "ts"
        )
        .agg(count("*").alias("alerts"))
    )
    overlap_rows = alert_counts.groupBy(
        "device_id", (col("block") - 1).alias("block"), "pattern"
    ).agg(F.min(ts).alias("ts"), lit(0).alias("alerts"))
    block_offset = floor_div(ts, horizon_millis) - col("block")
    lookahead = Window.partitionBy("device_id", "block").orderBy("countdown")
    lookahead = lookahead.rangeBetween(Window.unboundedPreceding, -1)
    lead_times = {
        name: F.min(when(pattern == name, ts)).over(lookahead) - ts for name in PATTERNS
    }
    with_lead_times = (
        alert_counts.unionByName(overlap_rows)
        .withColumn(
            "countdown", block_offset * -horizon_millis - pmod(ts, lit(horizon_millis))
        )
        .withColumns(lead_times)
    )

    def summarize_pair(from_pattern: str, to_pattern: str) -> Column:
        weight = when(pattern == from_pattern, col("alerts"))
        followed_weight = when(col(to_pattern) <= horizon_millis, weight)
        mean_lead = try_divide(
            F.sum(followed_weight * col(to_pattern)), F.sum(followed_weight)
        )
        return struct(
            lit(from_pattern).alias("from_pattern"),
            lit(to_pattern).alias("to_pattern"),
            zeroifnull(F.sum(weight)).alias("alerts"),
            zeroifnull(F.sum(followed_weight)).alias("followed"),
            mean_lead.alias("mean_lead_millis"),
        )

    pairs = array(
        *(summarize_pair(first, second) for first, second in permutations(PATTERNS, 2))
    )
    return with_lead_times.agg(pairs.alias("pairs")).select(inline("pairs"))


def _audit_rules() -> dict[str, Column]:
    pattern = col("pattern")
    threshold = col("threshold")
    is_below_threshold = (col("trigger_value") < threshold) & ~threshold.isNaN()
    return {
        "unknown_pattern": ~pattern.isin(*PATTERNS),
        "wrong_severity": col("severity") != severity_of(pattern),
        "wrong_id": col("alert_id") != alert_id(pattern),
        "below_threshold": pattern.isin(OVERHEAT, SPIKE) & is_below_threshold,
        "repeated_row": col("copies") > 1,
        "shared_id": col("rows_with_id") > 1,
    }


def find_violations(alerts: DataFrame) -> DataFrame:
    """Return one row per distinct alert and violated ``rule``, with the number of ``copies``."""
    distinct = alerts.groupBy(*ALERT_COLUMNS).agg(count("*").alias("copies"))
    id_counts = distinct.groupBy("alert_id").agg(count("copies").alias("rows_with_id"))
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in _audit_rules().items())
    )
    return (
        join_aggregates(
            distinct, id_counts.filter(col("rows_with_id") > 1), ["alert_id"], "left"
        )
        .select(explode(violated_rules).alias("rule"), *ALERT_COLUMNS, "copies")
        .filter(col("rule").isNotNull())
    )


def summarize_audit(alerts: DataFrame, violations: DataFrame) -> DataFrame:
    """Count ``checked`` and ``failed`` alerts per rule, given the output of `find_violations`."""
    rules = list(_audit_rules())
    failure_counts = (
        zeroifnull(F.sum(when(col("rule") == rule, col("copies")))).alias(rule)
        for rule in rules
    )
    checked_count = alerts.agg(count("*")).scalar()
    return (
        violations.agg(*failure_counts)
        .unpivot([], rules, "rule", "failed")
        .select("rule", checked_count.alias("checked"), "failed")
    )
