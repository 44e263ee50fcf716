"""Tests that jobs produce the same result when rerun, interrupted or batched differently."""

from __future__ import annotations

import math
import time
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest

from millwatch.jobs import detecting, upkeep
from millwatch.operators import devices
from millwatch.operators.detection import detect, detect_patterns
from millwatch.plans import replays
from millwatch.schemas import ALERTS_SCHEMA, MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.settings import DetectorSettings
from millwatch.sources.committed import UpsertTable
from millwatch.sources.dated import DatedTable
from millwatch.sources.history import AlertHistory, open_quarantine_table
from millwatch.sources.live_store import LiveAlerts
from millwatch.streaming import detector, live_alerts, live_readings, service, silence
from millwatch.streaming.feed import Feed
from tests import frames
from tests.awkward import make_arrow_table
from tests.brute_force import Reading
from tests.checking import assert_same_rows, run_reference_sql, to_tuples

# One device overheats, flatlines and spikes across every possible batch boundary,
# while another stops reporting.
VALUES = [50.0] * 2 + [101.0] * 24 + [900.0, 50.0, 101.0, 101.0, 101.0]
ROWS = [Reading(0, "fan", "north", "rpm", 1.0, 1_000, 1_000)] + [
    Reading(n, "pump", "north", "temperature_c", value, 2_000 * n, 2_000 * n)
    for n, value in enumerate(VALUES, 1)
]
NOW = ROWS[-1].arrival_ts


def land(folder, rows, schema=READINGS_SCHEMA):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def as_message(r: Reading):
    payload = f'{{"value": {r.value}, "ts": {r.ts}}}'.encode()
    return r.seq, f"telemetry/{r.site}/{r.device_id}/{r.metric}", payload, r.arrival_ts


@contextmanager
def crash_at_last_write(
    write=UpsertTable.upsert, table=UpsertTable, after: bool = False
):
    """Inject a crash just before or ``after`` a job's last write and assert that the job fails."""

    def crash(*args):
        if after:
            write(*args)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(table, write.__name__, crash)
        yield


def test_scheduled_detection_recovers_from_crash_followed_by_larger_load(
    spark, tmp_path
):
    store = f"{tmp_path}/store"
    run = partial(
        detecting.detect_new,
        spark,
        land(tmp_path / "in", ROWS),
        store,
        f"{tmp_path}/state",
    )
    run(through_seq=4)
    with crash_at_last_write():
        run(through_seq=14)
    run()
    counts = run().select("device_id", "readings", "overheats", "flatlines", "spikes")
    assert_same_rows(counts, [("fan", 1, 0, 0, 0), ("pump", 31, 2, 1, 1)])
    expected = detect_patterns(frames.make_df(spark, ROWS, READINGS_SCHEMA)).drop("seq")
    assert_same_rows(
        AlertHistory(spark, store).read().drop("alert_date"), to_tuples(expected)
    )


def test_service_recovers_from_crash_with_nothing_to_backfill(spark, tmp_path):
    store = f"{tmp_path}/store"
    quarantine = f"{tmp_path}/quarantine"
    input_dir = tmp_path / "in"

    def run():
        paths = store, quarantine, f"{tmp_path}/state"
        job = service.start_service(
            spark, Feed(str(input_dir)), *paths, clock=None, sink="history"
        )
        job.awaitTermination()

    land(input_dir, map(as_message, ROWS[:5]), MESSAGES_SCHEMA)
    run()
    # The malformed payload is synthetic.
    land(
        input_dir,
        [*map(as_message, ROWS[5:]), (99, "telemetry/a/b/c", b"{bad", NOW)],
        MESSAGES_SCHEMA,
    )
    with crash_at_last_write(DatedTable.append, DatedTable, after=True):
        run()
    run()
    expected = to_tuples(detect(frames.make_df(spark, ROWS, READINGS_SCHEMA), NOW))
    assert_same_rows(AlertHistory(spark, store).read().drop("alert_date"), expected)
    assert_same_rows(
        detecting.backfill(spark, str(input_dir), store, quarantine).drop("alert_date"),
        expected,
    )
    assert to_tuples(
        open_quarantine_table(spark, quarantine).read().select("payload")
    ) == [(b"{bad",)]


def test_service_rejects_invalid_topic_filter_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="invalid topic filter"):
        service.start_service(
            spark, Feed("nowhere"), "a", "b", str(tmp_path), topic_filter="#/x"
        )


def test_sweep_waits_for_same_timestamp_readings_in_next_batch(spark, tmp_path):
    feed = Feed(str(tmp_path / "in"), ends_at=50_000)
    counters = []
    batches = [
        [
            Reading(n, name, "s", "rpm", 1.0, 1, 1)
            for n, name in enumerate(["back", "gone"])
        ]
        + [Reading(2, "noise", "s", "rpm", math.nan, 1, 40_000)],
        [
            Reading(3, "back", "s", "rpm", 1.0, 40_000, 40_000),
            Reading(4, "noise", "s", "rpm", math.nan, 1, 50_000),
        ],
    ]
    for batch in batches:
        land(tmp_path / "in", batch)
        silence.start_sweeps(
            spark, feed, f"{tmp_path}/swept", f"{tmp_path}/a"
        ).awaitTermination()
        query = detector.start_counters(spark, feed, f"{tmp_path}/b")
        query.awaitTermination()
        counters += to_tuples(detector.read_counters(spark, f"{tmp_path}/b"))
        assert tuple(query.lastProgress.observedMetrics["totals"]) == counters[-1]
    dropouts = silence.read_dropouts(spark, f"{tmp_path}/swept").select(
        "device_id", "ts"
    )
    assert_same_rows(dropouts, [("gone", 40_000), ("gone", 50_000)])
    assert counters == [(2, 1, 2, 0, 0, 0, 0, 0), (3, 2, 2, 0, 0, 0, 2, 2)]


def test_device_stats_recover_from_crash_between_state_update_and_upsert(
    spark, tmp_path
):
    feed = Feed(land(tmp_path / "in", ROWS[:9]))
    table = f"{tmp_path}/table"
    start = partial(
        live_readings.start_device_stats, spark, feed, table, f"{tmp_path}/state"
    )
    start().awaitTermination()
    assert not any(
        row.stale for row in live_readings.read_device_stats(spark, table).collect()
    )
    land(tmp_path / "in", ROWS[9:])
    with crash_at_last_write():
        start().awaitTermination()
    start().awaitTermination()
    expected = devices.compute_current_stats(
        frames.make_df(spark, ROWS, READINGS_SCHEMA), NOW
    )
    assert_same_rows(live_readings.read_device_stats(spark, table), to_tuples(expected))


def test_late_reading_updates_windows_after_batch_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_readings, "_BATCHES_PER_MERGE", 2)
    feed = Feed(land(tmp_path / "in", ROWS[1:]))
    table = f"{tmp_path}/table"
    start = partial(
        live_readings.start_site_windows, spark, feed, table, f"{tmp_path}/state"
    )
    with crash_at_last_write(DatedTable.append, DatedTable, after=True):
        start().awaitTermination()
    land(tmp_path / "in", [ROWS[1]._replace(seq=99, value=-2.0)])
    start().awaitTermination()
    earliest_df = live_readings.read_site_windows(spark, table).filter(
        "window_start = -50000"
    )
    assert to_tuples(earliest_df) == [
        ("north", "temperature_c", -50_000, 5, 60.0, -2.0, 101.0)
    ]


def test_late_alert_merges_two_incidents(spark, tmp_path):
    snapshots = []
    for timestamps in ([0, 600_000], [300_000]):
        feed = Feed(
            land(
                tmp_path / "in",
                [frames.make_alert("pump", ts) for ts in timestamps],
                ALERTS_SCHEMA,
            )
        )
        query = live_alerts.start_incidents(
            spark, feed, f"{tmp_path}/table", f"{tmp_path}/state"
        )
        query.awaitTermination()
        snapshots.append(
            sorted(
                to_tuples(
                    live_alerts.incidents_table(spark, f"{tmp_path}/table").read()
                )
            )
        )
    assert snapshots == [
        [("pump", 0, 0, 1, 1), ("pump", 600_000, 600_000, 1, 1)],
        [("pump", 0, 600_000, 3, 3)],
    ]


def test_wall_clock_watch_keeps_alerting_after_the_feed_stops(spark, tmp_path):
    now = int(time.time() * 1_000)
    store = f"{tmp_path}/store"
    rows = [
        Reading(n, name, "s", "rpm", 1.0, now + n * 10**7, now)
        for n, name in enumerate(["dead", "ahead"])
    ]
    feed = Feed(land(tmp_path / "in", rows), every="200 milliseconds")
    settings = DetectorSettings(dropout_millis=3_000, dropout_sweep_millis=200)
    query = silence.start_wall_clock_watch(
        spark, feed, store, f"{tmp_path}/state", settings
    )
    try:
        deadline = time.monotonic() + 120
        while (
            time.monotonic() < deadline
            and silence.read_dropouts(spark, store).count() < 2
        ):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    alerts = silence.read_dropouts(spark, store).collect()
    assert {alert.device_id for alert in alerts} == {"dead"}
    assert len({alert.ts for alert in alerts}) == len(alerts) >= 2
    assert all(alert.ts % 200 == 0 and alert.ts > now + 3_000 for alert in alerts)


def test_every_wall_clock_sweep_flags_all_historical_series_as_dropouts(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    series = to_tuples(
        run_reference_sql("latest_reading", data_dir).select(
            ["device_id", "metric", "site"]
        )
    )
    settings = DetectorSettings(dropout_sweep_millis=500)
    dropouts = replays.live_dropout_watch(spark, data_dir, 3, settings)
    actual = to_tuples(dropouts.select("ts", "device_id", "metric", "site"))
    sweep_timestamps = {row[0] for row in actual}
    assert len(sweep_timestamps) >= 3
    assert_same_rows(actual, [(ts, *key) for ts in sweep_timestamps for key in series])


def test_minute_rollup_is_idempotent(spark, tmp_path):
    load = partial(
        upkeep.roll_up_minutes, spark, land(tmp_path / "in", ROWS), f"{tmp_path}/table"
    )
    for through_seq, expected_count in [
        (9, 10),
        (9, 10),
        (None, 32),
        (9, 32),
        (None, 32),
    ]:
        assert (
            sum(row["count"] for row in load(through_seq).collect()) == expected_count
        )


def test_trimming_keeps_the_newest_alerts_and_the_lifetime_count(spark, tmp_path):
    trim = partial(upkeep.trim_live_alerts, spark, f"{tmp_path}/live")
    alerts = frames.alerts(
        spark, [frames.make_alert("pump", 1_000 * n) for n in range(1, 11)]
    )
    LiveAlerts(spark, f"{tmp_path}/live").append(alerts)
    retained_rows = to_tuples(trim(capacity=3))
    assert [(row[0], *row[-2:]) for row in retained_rows] == [
        (1, 10_000, 10),
        (2, 9_000, 10),
        (3, 8_000, 10),
    ]
    assert to_tuples(trim(3)) == retained_rows
    assert to_tuples(trim(-4)) == retained_rows[:1]
