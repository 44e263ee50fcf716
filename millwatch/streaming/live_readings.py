"""Tables maintained from the readings stream: device statistics, site trends and confirmed faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions import moments
from millwatch.functions.numbers import floor_div
from millwatch.functions.times import MINUTE, SECOND, floor_to, utc_date
from millwatch.operators import cleaning, devices, incremental
from millwatch.schemas import (
    DEVICE_STATS_SCHEMA,
    READINGS_SCHEMA,
    SERIES_KEYS,
    TEMPERATURE,
    VIBRATION,
    column_names,
)
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings
from millwatch.sources.committed import UpsertTable
from millwatch.sources.dated import DatedTable
from millwatch.sources.sinks import file_sink, read_sink
from millwatch.streaming import keyed
from millwatch.streaming.checkpoints import claim_table
from millwatch.streaming.feed import StreamSource, with_cached_batch
from millwatch.streaming.inheritance import InheritedCheckpoint
from millwatch.streaming.processors import WindowProcessor, read_series_state

CONFIRMATIONS_SCHEMA = (
    "heat_seq BIGINT, vibration_seq BIGINT, device_id STRING, heat_ts BIGINT, vibration_ts BIGINT, "
    "temperature_c DOUBLE, vibration_mm_s DOUBLE"
)

_SITE_WINDOW_KEY = ("site", "metric", "window_start")
_BATCHES_PER_MERGE = 100


def start_device_stats(
    spark: SparkSession,
    feed: StreamSource,
    table: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Upsert the window statistics of each series that has readings in a micro-batch.

    Windows are held in Spark's keyed state. In update mode, the query emits one row per changed series.
    """
    output_table = UpsertTable(
        spark, claim_table(spark, table, checkpoint), DEVICE_STATS_SCHEMA, SERIES_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_time = lit(output_table.note().get("now"))
        now = batch_df.agg(greatest(F.max("arrival_ts"), previous_time)).first()[0]
        stats = devices.format_window_stats(
            batch_df.filter(col("device_id") != keyed.PLACEHOLDER_KEY), now, settings
        )
        output_table.upsert(stats, batch_id, {"now": now})

    grouped_series = keyed.group_raw_by_series(feed.read(spark, READINGS_SCHEMA))
    updates = WindowProcessor(settings).events(grouped_series, "update")
    with keyed.state_on_disk(updates.sparkSession):
        return feed.for_each_batch(
            updates, checkpoint, with_cached_batch(process_batch), "update"
        )


def look_up_series(
    spark: SparkSession,
    checkpoint: str,
    device_id: str,
    metric: str = TEMPERATURE,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one series' statistics (at most one row) from the state of a job that maintains windows.

    Only the state partition that holds the series is read. Staleness is based on feed time; on an
    idle feed, the series becomes stale once a sweep detects a dropout.
    """
    batch_id = keyed.last_completed_batch_id(spark, checkpoint)
    state_df = read_series_state(spark, checkpoint, batch_id)
    feed_times = [InheritedCheckpoint.of(spark, checkpoint).feed_time]
    if batch_id >= 0:
        state_df = keyed.read_single_series(state_df, device_id, metric)
        feed_times.append(keyed.feed_time(spark, checkpoint, batch_id))
    else:
        state_df = state_df.filter(
            (col("device_id") == device_id) & (col("metric") == metric)
        )
    now = state_df.agg(F.max(greatest("last_dropout", *map(lit, feed_times)))).scalar()
    windows = incremental.get_latest_windows(state_df.filter(col("window_count") > 0))
    return devices.format_window_stats(windows, now, settings)


def read_device_stats(
    spark: SparkSession, table: str, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the device statistics. Inactive series are not rewritten, so ``stale`` is recomputed on read."""
    stats_table = UpsertTable(spark, table, DEVICE_STATS_SCHEMA, SERIES_KEYS)
    now = stats_table.note().get("now")
    return stats_table.read().withColumn("stale", devices.is_stale(now, settings))


def read_site_windows(spark: SparkSession, table: str) -> DataFrame:
    """Return the count, mean, min and max of every window written by `start_site_windows`."""
    windows = _merge_site_window_partials(
        _site_window_partials_table(spark, table).read()
    )
    return windows.select(
        *_SITE_WINDOW_KEY, "part.count", "part.mean", "part.min", "part.max"
    )


def start_site_windows(
    spark: SparkSession,
    feed: StreamSource,
    table: str,
    checkpoint: str,
    length_millis: int = MINUTE,
    slide_millis: int = 10 * SECOND,
) -> StreamingQuery:
    """Write sliding-window aggregates per site and metric, updating them when late readings arrive.

    There is no watermark, since one device whose clock runs ahead would close the windows of all
    devices. The query is also stateless: each micro-batch appends partial aggregates per window, and
    the date partitions that changed are compacted periodically.
    """
    if slide_millis <= 0 or length_millis <= 0 or length_millis % slide_millis:
        raise ValueError("the window length must be a positive multiple of the slide")
    partials_table = _site_window_partials_table(
        spark, claim_table(spark, table, checkpoint)
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        partials = (
            readings.groupBy(
                "site", "metric", floor_to(col("ts"), slide_millis).alias("slide")
            )
            .agg(moments.summarize("value").alias("part"))
            .withColumn(
                "lag", explode(lit(list(range(0, length_millis, slide_millis))))
            )
            .withColumn("window_start", col("slide") - col("lag"))
        )
        partials_table.append(_merge_site_window_partials(partials), batch_id)
        if (batch_id + 1) % _BATCHES_PER_MERGE == 0:
            partials_table.merge(_merge_site_window_partials)

    return feed.for_each_batch(
        cleaning.normalize(feed.read(spark, READINGS_SCHEMA)), checkpoint, process_batch
    )


def read_confirmations(spark: SparkSession, table: str) -> DataFrame:
    """Read the temperature and vibration pairs written by `start_confirmations`."""
    return read_sink(spark, table, CONFIRMATIONS_SCHEMA)


def start_confirmations(
    spark: SparkSession,
    feed: StreamSource,
    table: str,
    checkpoint: str,
    heat_above: float = DEFAULT_SETTINGS.overheat_threshold,
    vibration_above: float = 7.0,
    within_millis: int = 2 * SECOND,
    salts: int = 2,
) -> StreamingQuery:
    """Join each device's high temperature and high vibration readings at most ``within_millis`` apart.

    The stream-stream join key is the device, a time bucket and one of ``salts`` salt values. This
    spreads a hot device across tasks and compares only readings that are close in time. Either side
    may arrive arbitrarily late, so the state retains all readings above the thresholds, and no others.
    """
    readings = cleaning.normalize(feed.read(spark, READINGS_SCHEMA))

    def to_time_bucket(ts: Column) -> Column:
        return floor_div(ts, max(2 * within_millis, 1))

    def filter_above_threshold(metric: str, threshold: float, prefix: str) -> DataFrame:
        breaches = readings.filter(
            (col("metric") == metric) & (col("value") > threshold)
        )
        return breaches.selectExpr(
            "device_id", f"seq {prefix}_seq", f"ts {prefix}_ts", f"value {metric}"
        )

    heat_df = filter_above_threshold(TEMPERATURE, heat_above, "heat").withColumns(
        {
            "cell": to_time_bucket(col("heat_ts")),
            "salt": pmod(F.hash("heat_seq"), lit(salts)),
        }
    )
    first_bucket = to_time_bucket(col("vibration_ts") - within_millis)
    vibration_df = (
        filter_above_threshold(VIBRATION, vibration_above, "vibration")
        .withColumn("cell", explode(array(first_bucket, first_bucket + 1)))
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    pairs = (
        heat_df.join(vibration_df, ["device_id", "cell", "salt"])
        .filter(F.abs(col("heat_ts") - col("vibration_ts")) <= within_millis)
        .select(*column_names(CONFIRMATIONS_SCHEMA))
    )
    pairs_with_date = pairs.withColumn("heat_date", utc_date(col("heat_ts")))
    writer = file_sink(
        pairs_with_date, claim_table(spark, table, checkpoint), "heat_date"
    )
    with keyed.state_on_disk(pairs.sparkSession):
        return feed.start(writer, checkpoint)


def _site_window_partials_table(spark: SparkSession, path: str) -> DatedTable:
    schema = f"site STRING, metric STRING, window_start BIGINT, part {moments.TYPE}"
    return DatedTable(spark, path, schema, "window_start", "window_date", "trends")


def _merge_site_window_partials(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*_SITE_WINDOW_KEY).agg(
        moments.merge_summaries("part").alias("part")
    )
