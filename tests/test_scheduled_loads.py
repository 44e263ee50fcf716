"""Tests for the scheduled detector's source scan count and handling of edge-case loads."""

from __future__ import annotations

import math
from functools import partial

import pytest

from millwatch.jobs import detecting
from millwatch.schemas import READINGS_SCHEMA
from millwatch.settings import DEFAULT_SETTINGS
from millwatch.sources.detector_state import DetectorState
from tests.checking import assert_same_rows
from tests.frames import groups_cut_above
from tests.test_recovery import ROWS, land


@pytest.fixture
def passes(spark, monkeypatch):
    """Return an accumulator that counts how many times the detector scans its source."""
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(rows):
        scan_count.add(1)
        return rows

    rdd = spark.sparkContext.parallelize([tuple(row) for row in ROWS], 1).mapPartitions(
        count_scans
    )
    source_df = spark.createDataFrame(rdd, READINGS_SCHEMA)
    monkeypatch.setattr(detecting, "read_table", lambda *_: source_df)
    return scan_count


def test_load_is_scanned_once_for_planning_and_once_for_evaluation(
    spark, tmp_path, passes
):
    for through_seq in (14, None):
        passes.value = 0
        detecting.detect_new(
            spark, "", f"{tmp_path}/store", f"{tmp_path}/state", through_seq
        )
        assert passes.value == 2


def test_hot_series_adds_one_scan_to_split_and_one_to_materialise(
    spark, tmp_path, passes
):
    with groups_cut_above(spark, 2):
        detecting.detect_new(spark, "", f"{tmp_path}/store", f"{tmp_path}/state")
    assert passes.value == 4


def test_state_resumes_with_blank_duplicate_and_invalid_readings(
    spark, tmp_path, any_slicing
):
    # Synthetic data: blank names, a duplicate, null fields, and a final load with no valid reading.
    rows = [
        (1, None, None, None, 101.0, 1_000, 1_000),
        (2, "fan", "a", "rpm", None, None, 2_000),
        (3, " ", "a", "", 102.0, 3_000, 3_000),
        (4, "", "a", None, 102.0, 3_000, 4_000),
        (5, "unknown", "a", "value", 103.0, 5_000, 5_000),
        (6, "fan", "a", "rpm", math.nan, 6_000, 6_000),
        (7, "pump", "a", "rpm", math.inf, 7_000, 7_000),
    ]
    paths = land(tmp_path / "in", rows), f"{tmp_path}/store", f"{tmp_path}/state"
    run = partial(detecting.detect_new, spark, *paths)
    run(through_seq=2)
    run(through_seq=6)
    state_df = run().select(
        "device_id", "last_seq", "window_count", "breach_run", "overheats"
    )
    assert_same_rows(state_df, [("unknown", 5, 4, 4, 1), ("fan", 2, 1, 0, 0)])
    assert DetectorState(spark, paths[-1], DEFAULT_SETTINGS).mark() == 7
