"""Small test cases compared exactly against hand-calculated results."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from millwatch.operators import baselines, devices, signals
from millwatch.plans import detection, fleet, history, ingestion, replays
from millwatch.schemas import READINGS_SCHEMA
from tests import awkward, frames
from tests.checking import to_tuples

HEAT, SHAKE = "temperature_c", "vibration_mm_s"

# A fan stops reporting after two readings, while a pump overheats and reports high vibration.
FEED = [
    (1, "fan", "north", "rpm", 10.0, 1_000, 1_000),
    (2, "fan", "north", "rpm", 20.0, 2_000, 2_000),
    (3, "pump", "south", HEAT, 101.0, 38_000, 38_000),
    (4, "pump", "south", HEAT, math.nan, 38_500, 38_500),
    (5, "pump", "south", HEAT, 102.0, 39_000, 39_000),
    (6, "pump", "south", HEAT, 106.0, 40_000, 40_000),
    (7, "pump", "south", SHAKE, 8.0, 41_000, 61_000),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "readings": FEED,
        "stats_requests": [
            (1, 999, "fan", "rpm"),
            (2, 1_999, "fan", "rpm"),
            (3, 70_001, "pump", None),
        ],
        "alert_log": [
            frames.make_alert("pump", 5, trigger_value=zero)
            for zero in (-0.0, 0.0, -0.0)
        ]
        + [frames.make_alert("fan", 7, "SPIKE")],
        "alert_requests": [
            (1, 6, None, None, None),
            (2, 9, " ", "warning", 0),
            (3, 4, "", "", 9),
        ],
        "messages": [
            (1, "plant/a/b", b"", 1),
            (2, "plant", b"", 2),
            (3, "Plant/a", b"", 3),
        ],
        "subscriptions": [(10, "plant/#"), (20, "+/a"), (30, "plant/#/b")],
    }
    return awkward.write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def sorted_rows(df, *columns):
    return sorted(to_tuples(df.select(*columns or df.columns)))


def test_summary_counts_one_overheat_and_three_dropout_alerts(spark, folder):
    assert sorted_rows(fleet.processor_summary(spark, folder)) == [
        (6, 4, 0.1, 3, "parquet", 60_000)
    ]


def test_throughput_and_active_keys_over_time(spark, folder):
    assert sorted_rows(fleet.throughput(spark, folder)) == [
        (0, 2, 2, 0.2),
        (30_000, 2, 4, 0.1),
        (40_000, 1, 5, 0.1),
        (60_000, 1, 6, 0.1),
    ]
    assert sorted_rows(fleet.active_keys(spark, folder)) == [
        (0, 2, 2, 2),
        (60_000, 1, 1, 3),
    ]


def test_stats_lookup_is_point_in_time_by_arrival(spark, folder):
    assert sorted_rows(fleet.stats_lookup(spark, folder)) == [
        (2, "fan", "north", "rpm", 1, 10.0, 10.0, 10.0, 0.0, 60_000, 1_000, False),
        (3, "pump", "south", HEAT, 3, 103.0, 101.0, 106.0, 2.16, 60_000, 40_000, True),
    ]


def test_merge_upserts_stats_and_keeps_unmatched_rows(spark, tmp_path):
    snapshots = [
        (index, 1, device, "old", "rpm", 9, 1.0, 1.0, 1.0, 0.0, 60_000, 500, False)
        for index, device in enumerate(["fan", "retired"])
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"readings": FEED[:3], "stats_snapshots": snapshots}
    )
    merged = fleet.merge_device_stats(spark, data_dir)
    assert sorted_rows(
        merged, "device_id", "site", "count", "mean", "stale", "merge_action"
    ) == [
        ("fan", "north", 2, 15.0, True, "updated"),
        ("pump", "south", 1, 101.0, False, "inserted"),
        ("retired", "old", 9, 1.0, True, "kept"),
    ]


def test_alert_pages_preserve_signed_zeros(spark, folder):
    pages = history.recent_alerts(spark, folder)
    assert sorted_rows(pages, "request_id", "position", "device_id") == [
        (1, 1, "pump"),
        (1, 2, "pump"),
        (1, 3, "pump"),
        (2, 1, "fan"),
    ]
    zeros = to_tuples(pages.filter("request_id = 1").select("trigger_value"))
    assert sorted(map(repr, zeros)) == ["(-0.0,)", "(-0.0,)", "(0.0,)"]


def test_dashboard_breaks_alert_ties_by_threshold_not_site(spark, tmp_path):
    baseline = [
        (n, "pump", "north", HEAT, 50.0 + n % 2, 1_000 + n, 1_000 + n)
        for n in range(60)
    ]
    spikes = [
        (n, "pump", site, HEAT, 90.0, 2_000, 2_000)
        for n, site in [(60, "north"), (61, "")]
    ]
    data_dir = awkward.write_tables(tmp_path, {"readings": baseline + spikes})
    dashboard = fleet.dashboard_snapshot(spark, data_dir)
    assert sorted_rows(
        dashboard.filter("section = 'alerts'"), "position", "time_of_day", "detail"
    ) == [
        (1, "00:00:02", "value 90 vs threshold 71.31"),
        (2, "00:00:02", "value 90 vs threshold 79.76"),
    ]


def test_messages_are_routed_to_matching_subscriptions(spark, folder):
    routed = ingestion.topic_filter(spark, folder)
    assert sorted_rows(routed, "subscription_id", "seq") == [(10, 1), (10, 2), (20, 3)]


def test_overheat_context_includes_every_metric_of_the_device(spark, folder):
    assert sorted_rows(detection.alert_context(spark, folder)) == [
        (6, HEAT, "pump", 40_000, 3, 103.0, 0, None, 106.0),
        (6, SHAKE, "pump", 40_000, 0, None, 1, 8.0, 8.0),
    ]


def test_temperature_joins_vibration_within_two_seconds(spark, folder):
    assert sorted_rows(replays.stream_heat_with_vibration(spark, folder)) == [
        (5, 7, "pump", 39_000, 41_000, 102.0, 8.0),
        (6, 7, "pump", 40_000, 41_000, 106.0, 8.0),
    ]


def test_constant_values_have_zero_std_dev_regardless_of_partitioning(spark):
    columns = [
        "id AS seq",
        "string(id % 40) AS device_id",
        "'rpm' AS metric",
        "1L AS ts",
    ]
    readings = spark.range(0, 4_100, 1, 7).selectExpr(
        *columns, "(id % 40) * 1.37D + 0.1D AS value"
    )
    minute_stats = signals.flatten_minute_summaries(
        signals.summarize_by_minute(readings)
    )
    assert {row.std_dev for row in minute_stats.collect()} == {0.0}
    with frames.groups_cut_above(spark, 64):
        assert {row.std_dev for row in baselines.sigma_clip(readings).collect()} == {
            0.0
        }


def test_current_window_includes_late_readings_after_event_time_jump(spark):
    samples = [(1.0, 1_000), (2.0, 40_000), (3.0, 5), (4.0, 100_000), (5.0, 41_000)]
    stats = devices.compute_current_stats(frames.readings(spark, pump=samples), 100_000)
    assert sorted_rows(stats, "count", "min", "max", "last_seen_ts") == [
        (4, 2.0, 5.0, 41_000)
    ]


def test_count_over_32_bits_is_preserved_or_raises_instead_of_becoming_null(spark):
    stats = devices.compute_current_stats(
        frames.make_df(spark, FEED[:1], READINGS_SCHEMA), 0
    )
    overflow_stats = stats.withColumn("count", col("count") + 2**31)
    assert sorted_rows(overflow_stats, "count") == [(2**31 + 1,)]
    with pytest.raises(PySparkException, match="over 32 bits"):
        devices.cast_to_served_schema(overflow_stats).collect()
