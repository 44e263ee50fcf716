"""Current statistics for each series, and the operator-facing queries built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    format_string,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from millwatch.functions import moments
from millwatch.functions.numbers import round_half_up
from millwatch.functions.text import is_blank_argument
from millwatch.functions.times import Instant, to_instant, is_older_than
from millwatch.operators.cleaning import normalize_series
from millwatch.operators.dropouts import get_last_arrivals
from millwatch.operators.series import ARRIVAL_ORDER, with_clock
from millwatch.primitives import scans
from millwatch.primitives.joins import is_broadcastable, prefilter
from millwatch.primitives.slices import SkewProfile, in_slices
from millwatch.primitives.trailing import with_trailing_window
from millwatch.schemas import DEVICE_STATS_COLUMNS, SERIES_KEYS, TEMPERATURE
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.workspace import as_work_table, materialize


def is_stale(now: Instant, settings: DetectorSettings) -> Column:
    """Return whether ``last_seen_ts`` is older than the dropout timeout as of ``now``."""
    return is_older_than(col("last_seen_ts"), settings.dropout_millis, now)


def format_window_stats(
    windows: DataFrame, now: Instant, settings: DetectorSettings, *id_cols: str
) -> DataFrame:
    """Format each reading's ``window`` as the device statistics columns, preceded by ``id_cols``."""
    statistics = moments.statistics("window")
    output_cols = {name: round_half_up(column) for name, column in statistics.items()}
    output_cols["count"] = statistics["count"]
    output_cols["window_millis"] = lit(settings.window_millis).cast("long")
    return (
        windows.withColumns({**output_cols, "last_seen_ts": col("ts")})
        .withColumn("stale", is_stale(now, settings))
        .select(*id_cols, *DEVICE_STATS_COLUMNS)
    )


def cast_to_served_schema(stats: DataFrame) -> DataFrame:
    """Cast ``count`` to the 32-bit integer that clients expect, failing on overflow."""
    count = col("count")
    overflow_error = raise_error(
        format_string("a window holds %d readings: over 32 bits", count)
    )
    return stats.withColumn(
        "count", when(count >= 2**31, overflow_error).otherwise(count.cast("int"))
    )


def open_windows(readings: DataFrame, window_millis: int) -> DataFrame:
    """Return the readings in the window that ends at each series' last arrival.

    The window starts at the first arrival whose ts is within ``window_millis`` of the series'
    maximum ts, and includes all later arrivals. Two aggregations find that start. As long as one
    value per series is small enough to broadcast, the history is neither shuffled nor sorted.
    """
    clocks = materialize(
        readings.groupBy(*SERIES_KEYS).agg(F.max("ts").alias("final_clock"))
    )
    join_hint = "broadcast" if is_broadcastable(clocks) else "rebalance"
    window_starts = (
        readings.join(clocks.hint(join_hint), list(SERIES_KEYS))
        .filter(col("ts") >= col("final_clock") - window_millis)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("seq").alias("first_seq"))
    )
    joined = readings.join(window_starts.hint(join_hint), list(SERIES_KEYS))
    return joined.filter(col("seq") >= col("first_seq")).drop("first_seq")


def compute_current_stats(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute statistics for the window that ends at each series' last arrival.

    Only a new reading evicts old ones, so a silent series keeps its statistics and is just marked
    stale. When a device changes site, its window carries over to the new site.
    """
    per_site = (
        open_windows(readings, settings.window_millis)
        .groupBy(*SERIES_KEYS, "site")
        .agg(
            F.max("seq").alias("seq"),
            max_by("ts", "seq").alias("ts"),
            moments.summarize("value").alias("part"),
        )
    )
    return format_window_stats(merge_partial_windows(per_site), now, settings)


def merge_partial_windows(partials: DataFrame) -> DataFrame:
    """Merge each series' ``part`` aggregates into a ``window``, with the last arrival's site and ts."""
    return partials.groupBy(*SERIES_KEYS).agg(
        max_by("site", "seq").alias("site"),
        max_by("ts", "seq").alias("ts"),
        moments.merge_summaries("part").alias("window"),
    )


def compute_series_stats(
    raw: DataFrame,
    now: Instant,
    device_id: str,
    metric: str = TEMPERATURE,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run `compute_current_stats` on one raw series. Return one row, or none if it never reported."""
    return compute_current_stats(
        normalize_series(raw, device_id, metric), now, settings
    )


def build_device_list(stats: DataFrame, site: str | None = None) -> DataFrame:
    """List statistics for series that last reported from ``site``, numbered by device and metric.

    A blank ``site`` lists all sites. The order is stored in ``position`` to avoid a single-task sort.
    """
    if not is_blank_argument(site):
        stats = stats.filter(col("site") == site)
    numbered = in_slices(materialize(stats), [], SERIES_KEYS).scan(
        position=scans.row_number()
    )
    return numbered.rows.select(*stats.columns, "position")


def get_stats_as_of_request(
    requests: DataFrame,
    readings: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return point-in-time statistics for each request's series as of ``request_ts``.

    A null metric defaults to temperature. Requests for a series that had not reported yet
    produce no row.
    """
    requests = requests.withColumn("metric", coalesce("metric", lit(TEMPERATURE)))
    readings = prefilter(readings, requests, SERIES_KEYS)

    timeline = readings.select(*SERIES_KEYS, "arrival_ts", "seq").unionByName(
        requests.withColumnRenamed("request_ts", "arrival_ts"), allowMissingColumns=True
    )
    skew_profile = SkewProfile.of(timeline, SERIES_KEYS)
    # Readings have a null request_id, so they sort before a request with the same timestamp.
    request_seqs = as_work_table(
        skew_profile.cut(timeline, ["arrival_ts", "request_id", "seq"])
        .scan(seq_then=scans.running_max(col("seq")))
        .rows.filter(col("request_id").isNotNull())
        .selectExpr("request_id", "arrival_ts AS request_ts", "seq_then AS seq")
    )
    series = with_clock(skew_profile.cut(readings, ARRIVAL_ORDER))
    windows = with_trailing_window(series, settings.window_millis).join(
        request_seqs, "seq"
    )
    return format_window_stats(windows, col("request_ts"), settings, "request_id")


def get_latest_readings(
    readings: DataFrame, now: Instant, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' last arrival and its age, which is negative if the device clock is ahead."""
    with_age = get_last_arrivals(readings).withColumn(
        "age_millis", to_instant(now) - col("ts")
    )
    return with_age.withColumn("stale", col("age_millis") > settings.dropout_millis)


def summarize_sites(latest: DataFrame) -> DataFrame:
    """Summarize `get_latest_readings` per site: devices, stale series and the hottest active device."""
    is_active_temperature = (col("metric") == TEMPERATURE) & ~col("stale")
    hottest = F.min(
        when(is_active_temperature, struct(-col("value"), "device_id", "value"))
    )
    return latest.groupBy("site").agg(
        count_distinct("device_id").alias("devices"),
        F.count("*").alias("series"),
        count_if("stale").alias("stale_series"),
        hottest["device_id"].alias("hottest_device"),
        hottest["value"].alias("hottest_value"),
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each series by ``polled_ts``, breaking ties by ``snapshot_id``."""
    latest = max_by(struct(*DEVICE_STATS_COLUMNS), struct("polled_ts", "snapshot_id"))
    return (
        snapshots.groupBy(*SERIES_KEYS).agg(latest.alias("newest")).select("newest.*")
    )


def upsert_stats(
    stored: DataFrame,
    updates: DataFrame,
    now: Instant,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert ``updates`` into the ``stored`` statistics, labeling each row with its ``merge_action``.

    A series with no update is 'kept', and only its stale flag is recomputed as of ``now``.
    """

    def nest_stats(stats: DataFrame, name: str) -> DataFrame:
        return stats.select(*SERIES_KEYS, struct(*DEVICE_STATS_COLUMNS).alias(name))

    is_stale_now = when(
        to_instant(now).isNotNull(), (col("last_seen_ts") > 0) & is_stale(now, settings)
    )
    refreshed = stored.withColumn("stale", coalesce(is_stale_now, "stale"))
    action = (
        when(col("fresh").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        nest_stats(refreshed, "stored")
        .join(nest_stats(updates, "fresh"), list(SERIES_KEYS), "full")
        .select(coalesce("fresh", "stored").alias("row"), action.alias("merge_action"))
        .select("row.*", "merge_action")
    )
