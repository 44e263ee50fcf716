"""Tests for windows and alert rules: worked examples and random series checked by brute force."""

from __future__ import annotations

import math
import statistics

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from millwatch.operators import devices, dropouts, series, tuning
from millwatch.operators.detection import detect_patterns
from millwatch.plans import detection
from millwatch.plans.dataset import table
from millwatch.schemas import READINGS_SCHEMA
from millwatch.settings import DetectorSettings
from tests import brute_force, frames
from tests.brute_force import Reading
from tests.checking import assert_same_rows


def group_by_device(df):
    return brute_force.group_by(
        sorted(df.collect(), key=lambda row: row.seq), lambda row: row.device_id
    )


def alternating_values(count):
    return [50 + n % 2 for n in range(1, count + 1)]


def test_window_bounds(spark, any_slicing):
    readings = frames.readings(
        spark,
        plain=[10, 20, 30],
        gap=[(100, 1_000), (100, 2_000), (50, 20_000)],
        just_in=[(999, 1_000), (10, 2_000), (20, 3_000), (30, 12_000)],
        just_out=[(999, 1_000), (10, 2_000), (20, 3_000), (30, 12_001)],
        ties=[(1, ts) for ts in (999, 1_000, 1_000, 11_000, 11_000, 11_001)],
        late=[(1, ts) for ts in (20_000, 1_000, 25_000, 31_000)],
        flat_after_outlier=[1e15] + [0.1] * 25,
        tiny_spread=[1e9 + n % 2 * 1e-3 for n in range(26)],
    )
    windows = group_by_device(series.compute_rolling_stats(readings, 10_000))

    def get_latest_stats(device):
        return tuple(
            windows[device][-1][c] for c in ("count", "mean", "min", "max", "std_dev")
        )

    assert get_latest_stats("plain") == pytest.approx(
        (3, 20, 10, 30, math.sqrt(200 / 3))
    )
    assert get_latest_stats("gap") == (1, 50, 50, 50, 0)
    assert get_latest_stats("just_in")[:4] == (3, 20, 10, 30)
    assert get_latest_stats("just_out")[:4] == (2, 25, 20, 30)
    assert [row["count"] for row in windows["ties"]] == [1, 2, 3, 3, 4, 3]
    assert [row["count"] for row in windows["late"]] == [1, 2, 3, 2]
    assert get_latest_stats("flat_after_outlier") == (11, 0.1, 0.1, 0.1, 0)
    window_values = [row.value for row in windows["tiny_spread"][-11:]]
    assert get_latest_stats("tiny_spread")[4] == pytest.approx(
        statistics.pstdev(window_values), rel=1e-3
    )


def test_each_rule_fires_expected_alerts(spark, any_slicing):
    readings = frames.readings(
        spark,
        one_breach=[105],
        three_breaches=[101, 102, 103],
        interrupted=[101, 102, 95, 101, 101.5, 102],
        long_breach=range(102, 112),
        on_the_limit=[100] * 5,
        hours_apart=[(101, 1), (102, 3_600_001), (103, 7_200_001)],
        ten_equal=[42] * 10,
        many_equal=[42] * 30,
        signed_zeros=[0.0] * 6 + [-0.0] * 6,
        too_few_for_a_spike=[*alternating_values(16), 200],
        spike=[*alternating_values(20), 200],
        exactly_four_deviations=[1] * 8 + [(1, 9_000)] * 8 + [(2, 9_000)],
        dip=[*alternating_values(20), -100],
    )
    alerts = detect_patterns(readings).drop("alert_id", "site", "metric", "seq")
    assert_same_rows(
        alerts,
        [
            ("three_breaches", "OVERHEAT", "CRITICAL", 103.0, 100.0, 3, 102.0, 3_000),
            ("interrupted", "OVERHEAT", "CRITICAL", 102.0, 100.0, 3, 100.42, 6_000),
            ("long_breach", "OVERHEAT", "CRITICAL", 104.0, 100.0, 3, 103.0, 3_000),
            ("hours_apart", "OVERHEAT", "CRITICAL", 103.0, 100.0, 3, 103.0, 7_200_001),
            ("many_equal", "FLATLINE", "WARNING", 42.0, 42.0, 10, 42.0, 11_000),
            ("spike", "SPIKE", "WARNING", 200.0, 184.98, 1, 57.62, 21_000),
            (
                "exactly_four_deviations",
                "FLATLINE",
                "WARNING",
                1.0,
                1.0,
                10,
                1.0,
                9_000,
            ),
            ("exactly_four_deviations", "SPIKE", "WARNING", 2.0, 2.0, 1, 1.06, 9_000),
        ],
    )


def test_run_alerts_use_full_window_when_other_readings_are_pruned(spark, any_slicing):
    readings = frames.readings(
        spark,
        twice=[
            *alternating_values(30),
            101,
            102,
            103,
            *alternating_values(30),
            104,
            105,
            106,
            *alternating_values(30),
        ],
        on_the_edge=[
            (7, 999),
            (10, 1_000),
            (101, 5_000),
            (102, 2),
            (103, 6_000),
            (8, 6_000),
        ],
        stuck=[*alternating_values(9), *[(42, 10_000)] * 11, 0],
        quiet=alternating_values(40),
    )
    alerts = detect_patterns(
        readings, DetectorSettings(5_000), ["OVERHEAT", "FLATLINE"]
    )
    assert_same_rows(
        alerts.select("device_id", "pattern", "window_mean", "ts"),
        [
            ("twice", "OVERHEAT", 76.17, 33_000),
            ("twice", "OVERHEAT", 77.67, 66_000),
            ("on_the_edge", "OVERHEAT", 79.0, 6_000),
            ("stuck", "FLATLINE", 44.69, 10_000),
        ],
    )


def test_values_near_double_max_do_not_raise(spark):
    readings = frames.readings(
        spark, wild=[*alternating_values(20), 1e308, 1e308, 1e308, -1e308]
    )
    overheat = detect_patterns(readings).filter("pattern = 'OVERHEAT'").collect()
    assert [alert.trigger_value for alert in overheat] == [1e308]


def test_dropout_fires_strictly_after_timeout_and_repeats(spark):
    readings = frames.readings(spark, pump=[50])
    assert dropouts.sweep_once(readings, 31_000).isEmpty()
    assert [a.alert_id for a in dropouts.sweep_once(readings, 31_001).collect()] == [
        "pump:DROPOUT:31001"
    ]
    dropout_alerts = dropouts.replay_sweeps(readings, 60_000)
    assert sorted(alert.ts for alert in dropout_alerts.collect()) == [
        40_000,
        50_000,
        60_000,
    ]


def test_dropout_spanning_many_pages_emits_each_sweep_once(spark):
    dropout_alerts = dropouts.replay_sweeps(
        frames.readings(spark, pump=[50]), 250_030_000
    )
    assert sorted(dropout_alerts.select("ts").toArrow()["ts"].to_pylist()) == [
        *range(40_000, 250_030_001, 10_000)
    ]


def test_device_keeps_window_after_site_change(spark):
    rows = [
        (1, "m", "plant-a", "rpm", 10.0, 1_000, 1_000),
        (2, "m", "plant-b", "rpm", 20.0, 2_000, 2_000),
    ]
    readings = frames.make_df(spark, rows, READINGS_SCHEMA)
    stats = devices.compute_current_stats(readings, 2_000)
    assert devices.build_device_list(stats, "plant-a").isEmpty()
    assert [
        (row.mean, row.stale)
        for row in devices.build_device_list(stats, "plant-b").collect()
    ] == [(15, False)]
    assert devices.build_device_list(stats, " \t").count() == 1
    assert devices.compute_series_stats(readings, 122_000, "m", "rpm").first().stale
    assert devices.compute_series_stats(readings, 2_000, "m").isEmpty()


_SAMPLES = st.tuples(
    st.sampled_from("aab"),
    st.sampled_from([0.0, -0.0, 1.0, 1.0, 2.5, 7.0, 7.0, 90.0]),
    st.sampled_from([0, 0, 1, 2, 5, 40]),
    st.sampled_from([0, 0, 0, 0, 1, 12, -9]),
)
_SETTINGS = st.builds(
    DetectorSettings,
    window_millis=st.sampled_from([1, 7, 30, 1_000]),
    overheat_threshold=st.sampled_from([-1.0, 1.0, 2.5]),
    overheat_consecutive=st.integers(1, 3),
    spike_std_devs=st.sampled_from([0.7, 2.0]),
    flatline_consecutive=st.integers(1, 2),
    dropout_millis=st.integers(1, 12),
    dropout_sweep_millis=st.integers(1, 9),
)


@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(samples=st.lists(_SAMPLES, min_size=80, max_size=120), settings=_SETTINGS)
def test_random_series_and_settings_match_brute_force(
    spark, any_slicing, samples, settings
):
    rows, now = [], 100
    for seq, (device, value, gap, delay) in enumerate(samples):
        now += gap
        rows.append(
            Reading(seq, device, f"site-{seq % 2}", "rpm", value, now - delay, now)
        )
    readings = frames.make_df(spark, rows, READINGS_SCHEMA)
    pattern_alerts = detect_patterns(readings, settings).select("seq", "pattern")
    assert_same_rows(pattern_alerts, brute_force.firings(rows, settings))
    dropout_alerts = dropouts.replay_sweeps(readings, now, settings).select(
        "device_id", "metric", "site", "ts"
    )
    assert_same_rows(dropout_alerts, brute_force.detect_dropouts(rows, now, settings))


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_backtest_counts_alerts_for_each_valid_config(spark, data_dir, caplog):
    candidates, errors = tuning.parse_configs(
        table(spark, data_dir, "detector_configs")
    )
    readings = brute_force.clean_readings(data_dir)
    series_by_seq = {r.seq: (r.device_id, r.metric) for r in readings}
    now = max(r.arrival_ts for r in brute_force.records(data_dir, "readings"))
    expected = []
    for settings, config_ids in brute_force.group_by(
        candidates, candidates.get
    ).items():
        alerts = [
            (pattern, series_by_seq[seq])
            for seq, pattern in brute_force.firings(readings, settings)
        ]
        alerts += [
            ("DROPOUT", dropout[:2])
            for dropout in brute_force.detect_dropouts(readings, now, settings)
        ]
        for pattern in ("OVERHEAT", "FLATLINE", "SPIKE", "DROPOUT"):
            series_keys = [key for name, key in alerts if name == pattern]
            expected += [
                (config_id, pattern, len(series_keys), len(set(series_keys)))
                for config_id in config_ids
            ]
    assert_same_rows(detection.backtest_configs(spark, data_dir), expected)
    assert errors and all(error in caplog.text for error in errors.values())


@pytest.mark.parametrize(
    "setting",
    [
        {"window_millis": 0},
        {"window_millis": 1.5},
        {"overheat_threshold": math.nan},
        {"overheat_consecutive": -1},
        {"spike_std_devs": math.inf},
        {"flatline_consecutive": True},
        {"dropout_millis": 2**63},
        {"dropout_sweep_millis": None},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        DetectorSettings(**setting)
