"""Service monitoring: current counters, historical metrics and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    format_string,
    greatest,
    lit,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import round_half_up
from millwatch.functions.text import format_decimal
from millwatch.functions.times import MINUTE, SECOND, floor_to, time_of_day
from millwatch.operators.alert_feed import FEED_TIEBREAKERS, newest
from millwatch.operators.cleaning import (
    first_arrival,
    is_valid_reading,
    cleaning_expressions,
)
from millwatch.operators.devices import build_device_list
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings

_DASHBOARD_COLUMNS = (
    "section position processed alerts_fired readings_per_second active_keys device_id site metric "
    "count mean min max std_dev stale ts pattern severity time_of_day detail"
).split()


def summary(
    raw: DataFrame,
    alerts: DataFrame,
    sink: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row with reading, alert and series counts, lifetime rate, sink and window size."""
    # Invalid readings are grouped under null series keys and only contribute to the uptime.
    key_columns = (
        when(is_valid_reading(), cleaning_expressions()[name]).alias(name)
        for name in SERIES_KEYS
    )
    per_series = raw.groupBy(*key_columns).agg(
        count_if(is_valid_reading()).alias("readings"),
        F.min("arrival_ts").alias("first"),
        F.max("arrival_ts").alias("last"),
    )
    processed = zeroifnull(F.sum("readings"))
    elapsed = greatest(F.max("last") - F.min("first"), lit(1))
    counters = per_series.agg(
        processed.alias("processed"),
        rate_per_second(processed, elapsed).alias("readings_per_second"),
        F.count("device_id").alias("active_keys"),
    )
    return counters.select(
        "processed",
        alerts.agg(F.count("*")).scalar().alias("alerts_fired"),
        "readings_per_second",
        "active_keys",
        lit(sink).alias("sink"),
        lit(settings.window_millis).cast("long").alias("window_millis"),
    )


def compute_ingest_rate(
    raw: DataFrame, interval_millis: int = 10 * SECOND
) -> DataFrame:
    """Compute the valid reading count, running total and lifetime rate per arrival interval."""
    elapsed = col("interval_ts") + interval_millis - first_arrival(raw)
    return (
        raw.filter(is_valid_reading())
        .groupBy(floor_to(col("arrival_ts"), interval_millis).alias("interval_ts"))
        .agg(F.count("*").alias("readings"))
        .withColumn("processed", _running_total("readings", "interval_ts"))
        .withColumn("readings_per_second", rate_per_second(col("processed"), elapsed))
    )


def compute_series_growth(readings: DataFrame) -> DataFrame:
    """Count reporting, new and cumulative series per arrival minute.

    State is never evicted, so the cumulative count is the number of keys in the detector's state.
    """
    series_minutes = readings.select(
        *SERIES_KEYS, floor_to(col("arrival_ts"), MINUTE).alias("minute_ts")
    )
    series_minutes = series_minutes.distinct()
    first_seen = series_minutes.groupBy(*SERIES_KEYS).agg(
        F.min("minute_ts").alias("minute_ts")
    )
    return (
        series_minutes.selectExpr("minute_ts", "1 AS reporting_keys", "0 AS new_keys")
        .union(first_seen.selectExpr("minute_ts", "0", "1"))
        .groupBy("minute_ts")
        .agg(*(F.sum(name).alias(name) for name in ("reporting_keys", "new_keys")))
        .withColumn("active_keys", _running_total("new_keys", "minute_ts"))
    )


def build_dashboard(
    counters: DataFrame, stats: DataFrame, alerts: DataFrame, max_alerts: int = 25
) -> DataFrame:
    """Union the 'summary', 'devices' and 'alerts' sections, each ranked by ``position``.

    Columns that do not apply to a section are null; select only the ones a view needs.
    """
    run_length = col("consecutive_count")
    detail = concat(
        lit("value "),
        format_decimal(col("trigger_value")),
        lit(" vs threshold "),
        format_decimal(col("threshold")),
        when(run_length > 1, format_string(" · %d consecutive", run_length)).otherwise(
            ""
        ),
    )
    feed = get_dashboard_alerts(alerts, max_alerts).drop("site")
    feed = feed.withColumns({"time_of_day": time_of_day(col("ts")), "detail": detail})
    devices = build_device_list(stats).withColumnRenamed("last_seen_ts", "ts")
    return (
        counters.withColumns({"section": lit("summary"), "position": lit(1)})
        .unionByName(
            devices.withColumn("section", lit("devices")), allowMissingColumns=True
        )
        .unionByName(
            feed.withColumn("section", lit("alerts")), allowMissingColumns=True
        )
        .select(*_DASHBOARD_COLUMNS)
    )


def get_dashboard_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` alerts in the order used by `build_dashboard`."""
    return newest(alerts, limit, ties=(*FEED_TIEBREAKERS, "threshold"))


def rate_per_second(count: Column, elapsed_millis: Column) -> Column:
    """Return readings per second, rounded to one decimal place."""
    return round_half_up(count / (elapsed_millis / SECOND), places=1)


def _running_total(value_column: str, period_column: str) -> Column:
    """Return the cumulative sum of ``value_column`` ordered by ``period_column``.

    The window is unpartitioned, but the input has one row per period and only grows with time.
    """
    return F.sum(value_column).over(Window.orderBy(period_column))
