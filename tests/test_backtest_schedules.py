"""Tests that a backtest evaluates all sweep schedules in a single pass over the readings."""

from __future__ import annotations

from millwatch.operators import cleaning, dropouts, tuning
from millwatch.schemas import READINGS_SCHEMA
from millwatch.settings import LONG_MAX, DetectorSettings
from tests import brute_force, frames
from tests.brute_force import Reading
from tests.checking import assert_same_rows

# Covers sweep periods that are equal, multiples of each other, and coprime.
CANDIDATES = {
    config_id: DetectorSettings(dropout_sweep_millis=period, dropout_millis=timeout)
    for config_id, (period, timeout) in enumerate(
        [(5, 8), (5, 8), (5, 20), (15, 8), (7, 3), (11, 30)]
    )
}


def test_additional_schedules_do_not_add_scans(spark, tmp_path):
    frames.readings(spark, pump=[1, 2, 3]).write.parquet(f"{tmp_path}/readings")
    readings = spark.read.parquet(f"{tmp_path}/readings")

    def count_scans(candidates):
        plan = (
            tuning.backtest(readings, 9_000, candidates)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        return plan.toString().count(" parquet")

    assert 0 < count_scans(CANDIDATES) == count_scans({0: CANDIDATES[0]})


def test_run_and_window_rules_reuse_one_shuffle(spark, tmp_path):
    frames.readings(spark, pump=range(8), fan=[1]).write.parquet(f"{tmp_path}/readings")
    candidates = {0: DetectorSettings(), 1: DetectorSettings(window_millis=2_000)}
    alert_counts = tuning.backtest(
        spark.read.parquet(f"{tmp_path}/readings"), 9_000, candidates
    )
    alert_counts.collect()
    plan = alert_counts._jdf.queryExecution().executedPlan().executedPlan().toString()
    # One scan feeds the shuffle; the other is for dropout detection.
    assert plan.count("FileScan parquet") == 2


def test_runs_count_duplicate_readings_and_null_timestamps(spark, any_slicing):
    # Synthetic data: a flatlined, overheating sensor with null IDs and timestamps, and one duplicate.
    raw_rows = [(seq, None, None, None, 101.0, None, None) for seq in (0, 1, 1, 2)]
    readings = cleaning.normalize(frames.make_df(spark, raw_rows, READINGS_SCHEMA))
    alert_counts = tuning.backtest(
        readings, 0, {7: DetectorSettings(flatline_consecutive=3)}
    )
    assert_same_rows(
        alert_counts.filter("alerts > 0"),
        [(7, "OVERHEAT", 1, 1), (7, "FLATLINE", 1, 1)],
    )


def test_dropouts_are_counted_per_schedule(spark):
    # Synthetic data: blank IDs, duplicates, null and late timestamps, and arrivals out of seq order.
    arrivals = [3, 3, 14, 9, 35, 36, 77, 70, 71, 140, 154, 155]
    raw_rows = [
        (seq, [None, "pump", " "][seq % 3], f"plant-{seq % 2}", None, None, ts, arrival)
        for seq, arrival in enumerate(arrivals * 2)
        for ts in [[arrival, None, arrival - 25, arrival + 10][seq % 4]]
    ]
    readings = cleaning.normalize(
        frames.make_df(spark, [*raw_rows, raw_rows[4]], READINGS_SCHEMA)
    )
    rows = sorted(Reading(*row) for row in readings.collect())
    expected = []
    for config_id, settings in CANDIDATES.items():
        dropout_keys = [
            dropout[:2] for dropout in brute_force.detect_dropouts(rows, 200, settings)
        ]
        expected.append(
            (config_id, "DROPOUT", len(dropout_keys), len(set(dropout_keys)))
        )
    alert_counts = tuning.backtest(readings, 200, CANDIDATES).filter(
        "pattern = 'DROPOUT'"
    )
    assert_same_rows(alert_counts, expected)


def test_silent_intervals_handle_null_and_long_max_arrival_times(spark):
    rows = [
        (0, "pump", "a", "m", 1.0, 1, None),
        (1, "pump", "a", "m", 1.0, 90, LONG_MAX),
    ]
    schedules = CANDIDATES[0], CANDIDATES[5]
    intervals = dropouts.find_silent_intervals(
        frames.make_df(spark, rows, READINGS_SCHEMA), 100, *schedules
    )
    actual = intervals.select("period", "first_sweep", "last_sweep")
    assert_same_rows(actual, [(5, 2, 20), (11, 3, 9)])
