"""Tests for reports on small edge-case inputs, with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date
from itertools import permutations

import pytest

from millwatch.plans.catalog import QUERIES
from millwatch.schemas import CURRENT, PATTERNS, TEMPERATURE, VIBRATION
from tests import awkward
from tests.checking import assert_same_rows
from tests.frames import make_alert

DAY_MILLIS = 86_400_000
FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)


def sample(value, ts, arrival_ts=None, device="a", metric="rpm", site="north"):
    return (
        device,
        site,
        metric,
        None if value is None else float(value),
        ts,
        arrival_ts or ts,
    )


def feed(*samples):
    return {"readings": [(seq, *row) for seq, row in enumerate(samples, 1)]}


def samples_per_second(*values):
    return [sample(value, 1_000 * n) for n, value in enumerate(values, 1)]


def samples_per_bucket(metric, values, device="a", first=1):
    return [
        sample(v, 10_000 * n, None, device, metric) for n, v in enumerate(values, first)
    ]


def make_alert_log(*alerts):
    return {"alert_log": list(alerts)}


FEED_WITH_GAPS = feed(
    sample(1, 1_000), sample(1, 31_000), sample(1, 61_001), sample(math.nan, 101_000)
)

CASES = {
    "dedupe_readings": (
        feed(
            sample(0.0, 1_000),
            sample(-0.0, 1_000, 9_000, site="south"),
            sample(1, 1_000),
        ),
        [
            (1, "a", "north", "rpm", 0.0, 1_000, 1_000, 2),
            (3, "a", "north", "rpm", 1.0, 1_000, 1_000, 1),
        ],
    ),
    "approx_heavy_topics": (
        {
            "messages": [
                (n, t, b"", 1) for n, t in enumerate("x" * 1_995 + "y" * 4 + "z")
            ]
        },
        [("x", 1_995, 2_000), ("y", 4, 2_000)],
    ),
    "feed_quality_report": (
        feed(
            sample(None, 0, 5, device=None),
            sample(1, 5, device=" "),
            sample(math.nan, 5, metric="", site="\t"),
            sample(1, 5),
        ),
        [("unknown", 2, 2, 0, 0, 1, 0, 1, 0.0), ("a", 2, 0, 1, 1, 0, 1, 0, 0.5)],
    ),
    "sample_loss": (
        feed(
            *samples_per_second(*range(10)),
            sample(1, 13_000),
            sample(1, 13_000),
            sample(1, 50_000),
        ),
        [("a", "rpm", 12, 1_000, 2, 2 / 14)],
    ),
    "clock_skew": (
        feed(
            sample(1, 10, 5),
            sample(1, 10, 40_010),
            sample(math.nan, 1, 50_001),
            sample(1, 0, 7),
        ),
        [("a", 3, -5, 40_000, 50_000, 50_000, True)],
    ),
    "overheat_episodes": (
        feed(*samples_per_second(101, 102, 100, 101, 109, 103, 104)),
        [(4, "a", "rpm", 4_000, 6_000, 7_000, 4, 109.0, True)],
    ),
    "flatline_episodes": (
        feed(*samples_per_second(*[0.0] * 10, *[-0.0] * 11, 5)),
        [(11, 21, "a", "rpm", 11_000, 21_000, 11, -0.0, 5.0)],
    ),
    "event_time_alert_diff": (
        feed(
            *(
                sample(*args)
                for args in zip([101, 102, 103, 50, 104, 105], [1, 2, 4, 3, 5, 6])
            )
        ),
        [
            (3, "OVERHEAT", "a", "rpm", 4, 103.0, "arrival"),
            (6, "OVERHEAT", "a", "rpm", 6, 105.0, "event_time"),
        ],
    ),
    "rule_scorecard": (
        {
            **feed(*samples_per_second(101, 102, 103)),
            "inspections": [
                (1, "a", "rpm", 3_000, 4_000, "hot"),
                (2, "a", "rpm", 0, 3_000, "hot"),
                (3, "a", "rpm", 0, 9_000, None),
            ],
        },
        [
            ("hot", "OVERHEAT", 2, 1, 0.5),
            *(("hot", pattern, 2, 0, 0.0) for pattern in PATTERNS[1:]),
        ],
    ),
    "site_wallboard": (
        feed(
            *(sample(99, 9_999, None, device, TEMPERATURE) for device in "ad"),
            sample(81, 9_999, None, "d", TEMPERATURE, "south"),
            *(sample(70, 10_000, None, device, TEMPERATURE) for device in "cb"),
            sample(900, 40_000, device="b"),
        ),
        [("north", 3, 4, 1, "b", 70.0), ("south", 1, 1, 1, None, None)],
    ),
    "site_history": (
        feed(sample(1, 1), sample(1, 2), sample(1, 3, site="south"), sample(1, 4)),
        [
            ("a", "rpm", 1, "north", 2, 1, 3, False),
            ("a", "rpm", 2, "south", 1, 3, 4, False),
            ("a", "rpm", 3, "north", 1, 4, None, True),
        ],
    ),
    "outage_intervals": (
        FEED_WITH_GAPS,
        [
            ("a", "rpm", 31_000, 61_001, "north", 30_001),
            ("a", "rpm", 61_001, None, "north", 39_999),
        ],
    ),
    "series_availability": (FEED_WITH_GAPS, [("a", "rpm", 100_000, 2, 10_000, 0.9)]),
    "audit_alert_history": (
        make_alert_log(
            *[make_alert("a", 1)] * 2,
            make_alert("a", 1, metric="rpm"),
            make_alert("b", 2, "SPIKE", severity="CRITICAL", threshold=1.0),
            ("x", "c", "", "", "overheat", "CRITICAL", 0.0, 0.0, 0, 0.0, 3),
        ),
        [
            *(
                (rule, 5, 1)
                for rule in ("unknown_pattern", "wrong_severity", "wrong_id")
            ),
            ("below_threshold", 5, 1),
            ("repeated_row", 5, 2),
            ("shared_id", 5, 3),
        ],
    ),
    "alert_rollup": (
        make_alert_log(
            make_alert("a", 1),
            make_alert("a", 2, "SPIKE", severity="critical"),
            make_alert("b", DAY_MILLIS, "SPIKE"),
        ),
        [
            (3, FIRST, "", "OVERHEAT", 1, 1, 1),
            (3, FIRST, "", "SPIKE", 1, 1, 1),
            (3, SECOND, "", "SPIKE", 1, 0, 1),
            (2, FIRST, "", None, 2, 2, 1),
            (2, SECOND, "", None, 1, 0, 1),
            (1, FIRST, None, None, 2, 2, 1),
            (1, SECOND, None, None, 1, 0, 1),
            (0, None, None, None, 3, 2, 2),
        ],
    ),
    "noisiest_devices": (
        make_alert_log(*(make_alert(device, 1) for device in "fffedcba")),
        [("", 1, "f", 3, 0.375, 0.375)]
        + [
            ("", n, device, 1, 0.125, (n + 2) / 8) for n, device in enumerate("abcd", 2)
        ],
    ),
    "alert_escalations": (
        make_alert_log(
            *(make_alert("a", ts, "SPIKE") for ts in (0, 100)),
            make_alert("a", 100),
            make_alert("a", 600_100),
        ),
        [("SPIKE", "OVERHEAT", 2, 2, 300_050.0)]
        + [
            (
                from_pattern,
                to_pattern,
                2 * (from_pattern in ("SPIKE", "OVERHEAT")),
                0,
                None,
            )
            for from_pattern, to_pattern in permutations(PATTERNS, 2)
            if (from_pattern, to_pattern) != ("SPIKE", "OVERHEAT")
        ],
    ),
    "alert_incidents": (
        make_alert_log(
            *(make_alert("a", ts, "SPIKE") for ts in (0, 600_001)),
            make_alert("a", 0),
            make_alert("a", 300_000, "DROPOUT"),
        ),
        [
            ("a", 0, 300_000, 3, 2, "DROPOUT,OVERHEAT,SPIKE", "OVERHEAT"),
            ("a", 600_001, 600_001, 1, 0, "SPIKE", "SPIKE"),
        ],
    ),
    "alert_floods": (
        make_alert_log(
            *[make_alert("a", 599_999)] * 11,
            *[make_alert("b", 600_000)] * 12,
            *[make_alert("a", 1_200_000)] * 10,
            *[make_alert("a", 1_800_000)] * 11,
        ),
        [("", 0, 1_200_000, 23, 2, 12), ("", 1_800_000, 2_400_000, 11, 1, 11)],
    ),
    "device_reliability": (
        make_alert_log(
            *(make_alert("a", 1_000 * s, "DROPOUT") for s in (10, 10, 25, 100)),
            make_alert("b", 1),
        ),
        [("a", 2, 35_000, 17_500.0, 65_000.0), ("b", 0, 0, None, None)],
    ),
    "resample_series": (
        feed(sample(1, 4_000), sample(2, 5_000), sample(3, 5_000), sample(4, 45_000)),
        [("a", "rpm", 5_000 + age, 3.0, age) for age in range(0, 30_001, 5_000)]
        + [("a", "rpm", 45_000, 4.0, 0)],
    ),
    "align_metrics": (
        feed(
            sample(70, 40_000, metric=TEMPERATURE),
            *(
                sample(*args, metric=CURRENT)
                for args in [(1, 10_000), (2, 10_000), (3, 40_001)]
            ),
            sample(5, 9_999, metric=VIBRATION),
        ),
        [(1, "a", 40_000, 70.0, 2.0, None)],
    ),
    "metric_correlation": (
        feed(
            *samples_per_bucket(CURRENT, range(10)),
            *samples_per_bucket(TEMPERATURE, range(100, 80, -2)),
            *samples_per_bucket("rpm", [7] * 10),
            *samples_per_bucket(VIBRATION, range(9)),
        ),
        [
            ("a", CURRENT, "rpm", 10, None),
            ("a", CURRENT, TEMPERATURE, 10, -1.0),
            ("a", "rpm", TEMPERATURE, 10, None),
        ],
    ),
    "peer_outliers": (
        feed(
            *(
                sample(value, 1, device=d)
                for d, value in zip("abcde", [10, 11, 12, 13, 50])
            )
        ),
        [("north", "rpm", 0, "e", 50.0, 5, 12.0, 1.0, 38.0)],
    ),
    "time_to_overheat": (
        feed(
            *samples_per_bucket(TEMPERATURE, [71, 72, 73, 74, 75]),
            *samples_per_bucket(
                TEMPERATURE, [70.5, 71, 71.5, 72, 72.5], device="slower"
            ),
        ),
        [("a", 0, 5, 0.1, 76.0, 240.0)],
    ),
    "learn_thresholds": (
        feed(
            *samples_per_second(*[9, 10, 11] * 10),
            *(sample(v, 100_000) for v in (15, 16, 101)),
        ),
        [("a", "rpm", 30, 10.0, 1.0, 15.9304, 3, 2, 1)],
    ),
    "virtual_temperature": (
        feed(
            *samples_per_bucket(CURRENT, range(1, 11)),
            *samples_per_bucket(TEMPERATURE, range(7, 27, 2)),
            *samples_per_bucket(CURRENT, [1, 2], first=30),
            *samples_per_bucket(TEMPERATURE, [10, 6], first=30),
        ),
        [("a", 10, 2.0, 5.0, 2, 3.0)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(
        QUERIES[name](spark, awkward.write_tables(tmp_path, tables)), expected
    )
