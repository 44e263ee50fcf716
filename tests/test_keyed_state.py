"""Tests for the streaming detector's keyed state: windows, timers, sinks and snapshot reads."""

from __future__ import annotations

import math
import random
import statistics
import time
from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwatch.cli import main
from millwatch.jobs import loading, serving, upkeep
from millwatch.operators.detection import detect, detect_patterns
from millwatch.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.settings import DetectorSettings
from millwatch.sources.dated import DatedTable
from millwatch.sources.history import (
    AlertHistory,
    open_quarantine_table,
    open_readings_table,
    open_invalid_readings_table,
)
from millwatch.sources.live_store import LiveAlerts
from millwatch.streaming import detector, ingest, keyed, live_readings, monitor, service
from millwatch.streaming.feed import Feed, Stream
from millwatch.streaming.open_window import OpenWindow
from tests import frames
from tests.brute_force import Reading
from tests.checking import assert_same_rows, to_tuples
from tests.test_recovery import NOW, ROWS, as_message, crash_at_last_write, land
from tests.test_service import (
    make_malformed_message,
    make_overheat_messages,
    count_rows_on_disk,
)

samples = st.tuples(
    st.integers(0, 30), st.sampled_from([0.1, 0.1, 0.1, -7.25, 3.0, 1e12])
)


def service_paths(base_dir):
    return [f"{base_dir}/{name}" for name in ("store", "quarantine", "state")]


@given(
    st.lists(st.lists(samples, min_size=1, max_size=12), max_size=5), st.integers(1, 12)
)
def test_window_restored_between_batches_matches_single_pass(batches, window_millis):
    window, window_stats = OpenWindow(), []
    for batch in batches:
        window = window.extended(*map(np.array, zip(*batch)))
        window_stats += window.trailing(len(batch), window_millis).T.tolist()
        window = OpenWindow.from_stored(*window.still_open(window_millis).stored())
        assert (
            len(window.clocks) <= window_millis + 1
            and window.summary()[0] == window_stats[-1][0]
        )
    all_samples = sum(batches, [])
    clocks = list(accumulate((ts for ts, _ in all_samples), max))
    for i, (count, mean, m2) in enumerate(window_stats):
        window_values = [
            all_samples[n][1]
            for n in range(i + 1)
            if clocks[n] >= clocks[i] - window_millis
        ]
        assert count == len(window_values) and mean == pytest.approx(
            statistics.fmean(window_values)
        )
        assert m2 / count == pytest.approx(
            statistics.pvariance(window_values), rel=1e-9, abs=0
        )


def test_hot_key_with_late_data_matches_batch_and_compaction_preserves_seq(
    spark, tmp_path
):
    rng, rows = random.Random(3), []
    for seq in range(30_000):
        device = "hot" if seq % 3 == 0 else f"m{seq % 200}"
        value = rng.choices([0.0, -0.0, 101.0, 7_000.0], [70, 4, 25, 1])[0]
        ts = 10**6 + seq // 9 * 40 - rng.choice([0, 0, 0, 90_000])
        rows.append(
            Reading(seq, device, rng.choice("ab"), "rpm", value, ts, 10**6 + seq)
        )
    rows.append(rows[-1]._replace(seq=30_000))
    feed = Feed(str(tmp_path / "in"))
    store = f"{tmp_path}/store"
    for batch in (rows[:17_000], rows[17_000:-1], rows[-1:]):
        for file_index in range(3):
            land(tmp_path / "in", batch[file_index::3][::-1])
        query = detector.start_pattern_detection(
            spark, feed, store, f"{tmp_path}/state"
        )
        query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (2, 2 * 201)

    expected = to_tuples(detect_patterns(frames.make_df(spark, rows, READINGS_SCHEMA)))
    assert {(row[1], row[4]) for row in expected} >= {
        ("hot", "SPIKE"),
        ("hot", "FLATLINE"),
    }
    assert upkeep.compact_history(spark, store) == []
    stored_alerts = AlertHistory(
        spark, store, schema=detector.READING_ALERTS_SCHEMA
    ).read()
    # Means of these values can fall exactly on a rounding tie, so compare them with a tolerance.
    assert_same_rows(
        stored_alerts.drop("alert_date", "window_mean"),
        [r[:9] + r[10:] for r in expected],
    )
    means = {(row.seq, row.pattern): row.window_mean for row in stored_alerts.collect()}
    assert all(abs(means[row[11], row[4]] - row[9]) < 0.011 for row in expected)


def test_upserts_only_changed_series_and_supports_state_lookup(spark, tmp_path):
    table_path = tmp_path / "table"
    checkpoint = f"{tmp_path}/state"
    initial_rows = [
        Reading(n, f"m{n}", "s", "rpm", 1.0, 1_000, 1_000) for n in range(50)
    ]
    new_rows = [Reading(50, "m7", "t", "rpm", 4.0, 2_000, 2_000)]
    new_rows.append(Reading(51, "m8", "s", "rpm", math.inf, 2_000, 40_000))
    for batch in (initial_rows, new_rows):
        feed = Feed(land(tmp_path / "in", batch))
        live_readings.start_device_stats(
            spark, feed, str(table_path), checkpoint
        ).awaitTermination()
    assert count_rows_on_disk(table_path) == 51
    actual = live_readings.look_up_series(spark, checkpoint, "m7", "rpm")
    assert to_tuples(actual) == [
        ("m7", "t", "rpm", 2, 2.5, 1.0, 4.0, 1.5, 60_000, 2_000, True)
    ]
    assert live_readings.look_up_series(
        spark, checkpoint, keyed.PLACEHOLDER_KEY, keyed.PLACEHOLDER_KEY
    ).isEmpty()


def test_wall_clock_timers_sweep_idle_feed_and_catch_up_after_restart(spark, tmp_path):
    start_ts = time.time_ns() // 1_000_000
    paths = service_paths(tmp_path)
    messages = make_overheat_messages("old", 0, 1_000) + make_overheat_messages(
        "ahead", 3, start_ts + 10**7
    )
    messages = [(*message[:-1], 5_000) for message in messages]
    feed = Feed(
        land(tmp_path / "in", messages, MESSAGES_SCHEMA), every="100 milliseconds"
    )
    settings = DetectorSettings(dropout_sweep_millis=500)
    for _ in range(2):
        restart_ts = time.time_ns() // 1_000_000
        job = service.start_service(
            spark, feed, *paths, settings=settings, sink="history"
        )
        try:
            service.await_sweeps(job)
        finally:
            job.stop()
    dropout_alerts = (
        AlertHistory(spark, paths[0]).read().filter("pattern = 'DROPOUT'").collect()
    )
    sweep_times = sorted(alert.ts for alert in dropout_alerts)
    assert {alert.device_id for alert in dropout_alerts} == {"old"}
    assert start_ts <= sweep_times[0] < restart_ts < sweep_times[-1]
    assert sweep_times == list(
        range(sweep_times[0] // 500 * 500, sweep_times[-1] + 1, 500)
    )


def test_backlog_does_not_trigger_false_dropouts(spark, tmp_path):
    for offset in range(0, len(ROWS), 8):
        land(
            tmp_path / "in", map(as_message, ROWS[offset : offset + 8]), MESSAGES_SCHEMA
        )
        time.sleep(0.01)
    feed = Feed(str(tmp_path / "in"), max_files=1, every="100 milliseconds")
    now, paths = NOW + 45_000, service_paths(tmp_path)
    job = service.start_service(
        spark, feed, *paths, clock=lambda _: now, sink="history"
    )
    try:
        service.await_sweeps(job)
    finally:
        job.stop()
    expected = to_tuples(detect(frames.make_df(spark, ROWS, READINGS_SCHEMA), NOW))
    assert_same_rows(AlertHistory(spark, paths[0]).read().drop("alert_date"), expected)


def test_custom_readings_stream_writes_to_bounded_store_by_default(
    spark, tmp_path, capsys
):
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 40).load()
    )
    readings = rate_stream.selectExpr(
        "value AS seq",
        "concat('m', value % 10) AS device_id",
        "'' AS site",
        "'rpm' AS metric",
        "IF(value = 0, double('NaN'), 200 + value) AS value",
        "1000 + value AS ts",
        "1000 + value AS arrival_ts",
        "'ignored' AS extra",
    )
    store, quarantine, checkpoint = paths = service_paths(tmp_path)
    job = service.start_service(spark, Stream(readings), *paths, clock=None, capacity=2)
    job.awaitTermination()
    page = serving.alert_page(spark, store, severity="Critical").select(
        "position", "alert_id"
    )
    assert_same_rows(page, [(1, "m0:OVERHEAT:1030"), (2, "m9:OVERHEAT:1029")])
    assert serving.alert_page(spark, store, "m1").isEmpty()
    assert (
        LiveAlerts(spark, store).alerts_fired(),
        count_rows_on_disk(tmp_path / "store"),
    ) == (10, 2)
    assert [
        row.seq
        for row in open_invalid_readings_table(spark, quarantine).read().collect()
    ] == [0]
    main(["dashboard", f"--checkpoint={checkpoint}"])
    assert "value 230 vs threshold 100 · 3 consecutive" in capsys.readouterr().out

    start = partial(
        service.start_service, spark, store=store, quarantine="q", checkpoint=checkpoint
    )
    for feed, kwargs, expected_error in [
        (Stream(readings), {"sink": "history", "clock": None}, "holds a bounded store"),
        (Stream(readings), {"sink": "ring", "clock": None}, "not 'ring'"),
        (
            Stream(readings.drop("ts")),
            {"clock": None},
            "ts must be bigint but is missing",
        ),
        (Stream(readings), {}, "needs an interval"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            start(feed, **kwargs)


@pytest.mark.parametrize(
    ("sink", "store"), [("history", DatedTable), ("bounded", LiveAlerts)]
)
def test_dashboard_excludes_partially_committed_batch(spark, tmp_path, sink, store):
    paths = service_paths(tmp_path)
    feed = Feed(str(tmp_path / "in"))
    start = partial(service.start_service, spark, feed, *paths, clock=None, sink=sink)
    land(tmp_path / "in", make_overheat_messages("pump", 0, 1_000), MESSAGES_SCHEMA)
    start().awaitTermination()
    land(tmp_path / "in", make_overheat_messages("fan", 3, 4_000), MESSAGES_SCHEMA)
    with crash_at_last_write(store.append, store, after=True):
        start().awaitTermination()
    assert serving.alert_page(spark, paths[0]).count() == 2
    dashboard = monitor.read_dashboard(spark, paths[2])
    assert_same_rows(
        dashboard.select("as_of", "section", "processed", "alerts_fired", "device_id"),
        [
            (3_000, "summary", 3, 1, None),
            (3_000, "devices", None, None, "pump"),
            (3_000, "alerts", None, None, "pump"),
        ],
    )


def test_ingest_is_idempotent_and_table_includes_recovered_readings(spark, tmp_path):
    output, quarantine, checkpoint = service_paths(tmp_path)
    start = partial(
        ingest.start_ingest,
        spark,
        Feed(f"{tmp_path}/in"),
        output,
        quarantine,
        checkpoint,
    )
    first_batch = [
        as_message(ROWS[0]),
        (1, "telemetry/north", b'{"value": 2}', 7),
        make_malformed_message(2, 8),
    ]
    land(tmp_path / "in", first_batch, MESSAGES_SCHEMA)
    start().awaitTermination()
    # Simulate a crash after the sinks commit but before the checkpoint commits.
    for commit in tmp_path.glob("state/**/commits/*"):
        commit.unlink()
    start().awaitTermination()
    for _ in range(2):
        loading.replay_quarantine(spark, quarantine, output, "telemetry/#")
    land(
        tmp_path / "in",
        [as_message(ROWS[3]), make_malformed_message(4, 9)],
        MESSAGES_SCHEMA,
    )
    start().awaitTermination()

    (partition_dir,) = tmp_path.glob("store/_streams/*/arrival_date=*")
    assert not any(entry.is_dir() for entry in partition_dir.iterdir())
    land(partition_dir, [ROWS[9]])
    assert_same_rows(
        open_readings_table(spark, output).read().select("seq"), [(0,), (1,), (3,)]
    )
    assert_same_rows(
        open_quarantine_table(spark, quarantine).read().select("seq"), [(2,), (4,)]
    )


def test_state_store_provider_override_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(config_key, "another.Provider")
    with keyed.state_on_disk(session):
        assert "RocksDB" in session.conf.get(config_key)
    assert session.conf.get(config_key) == "another.Provider"
