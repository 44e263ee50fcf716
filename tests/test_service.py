"""Tests for the streaming service alongside other jobs, outage handling and storage maintenance."""

from __future__ import annotations

from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from millwatch.cli import main
from millwatch.jobs import detecting, loading, serving, upkeep
from millwatch.operators.detection import detect_patterns
from millwatch.schemas import ALERTS_SCHEMA, MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.settings import DetectorSettings
from millwatch.sources import folders
from millwatch.sources.detector_state import DetectorState
from millwatch.sources.history import (
    AlertHistory,
    open_quarantine_table,
    open_readings_table,
)
from millwatch.sources.live_store import LiveAlerts
from millwatch.streaming import live_alerts, monitor, service
from millwatch.streaming.feed import Feed
from millwatch.streaming.replay import Replay
from tests import frames
from tests.brute_force import Reading
from tests.checking import assert_same_rows, to_tuples
from tests.test_recovery import ROWS, as_message, land

DAY_MILLIS = 86_400_000


def make_overheat_messages(device, first_seq, start_ts):
    seq_ts_pairs = [(first_seq + n, start_ts + 1_000 * n) for n in range(3)]
    return [
        as_message(Reading(n, device, "north", "rpm", 120.0 + n, ts, ts))
        for n, ts in seq_ts_pairs
    ]


def make_malformed_message(seq, arrival_ts):
    # The malformed payload is synthetic.
    return seq, "telemetry/a/b/c", b"{bad", arrival_ts


def run_service(spark, base_dir, checkpoint="state", landed="in"):
    paths = (f"{base_dir}/{name}" for name in ("store", "quarantine", checkpoint))
    feed = Feed(f"{base_dir}/{landed}")
    service.start_service(
        spark, feed, *paths, clock=None, sink="history"
    ).awaitTermination()


def count_rows_on_disk(directory):
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_backfill_between_runs_preserves_quarantined_rows(spark, tmp_path):
    land(tmp_path / "in", [make_malformed_message(1, 1_000)], MESSAGES_SCHEMA)
    run_service(spark, tmp_path)
    detecting.backfill(
        spark, *(f"{tmp_path}/{name}" for name in ("in", "store", "quarantine"))
    )
    land(tmp_path / "in", [make_malformed_message(2, 2_000)], MESSAGES_SCHEMA)
    run_service(spark, tmp_path)
    quarantined = open_quarantine_table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(quarantined.select("seq"), [(1,), (2,)])


def test_new_checkpoint_appends_alerts_to_existing_history(spark, tmp_path, capsys):
    for run, device in enumerate(["pump", "fan"], 1):
        land(
            tmp_path / device,
            make_overheat_messages(device, 0, 5_000 * run),
            MESSAGES_SCHEMA,
        )
        run_service(spark, tmp_path, checkpoint=f"state{run}", landed=device)
    page = serving.alert_page(spark, f"{tmp_path}/store").select("position", "alert_id")
    assert_same_rows(page, [(1, "fan:OVERHEAT:12000"), (2, "pump:OVERHEAT:7000")])
    main(
        [
            "alerts",
            f"--store={tmp_path}/store",
            "--device-id=pump",
            "--severity=critical",
        ]
    )
    assert "pump:OVERHEAT:7000" in capsys.readouterr().out


def test_rejects_table_written_from_another_checkpoint(spark, tmp_path):
    feed = Feed(land(tmp_path / "in", [frames.make_alert("pump", 1)], ALERTS_SCHEMA))
    start_query = partial(
        live_alerts.start_device_feeds, spark, feed, f"{tmp_path}/table"
    )
    start_query(f"{tmp_path}/first").awaitTermination()
    with pytest.raises(ValueError, match="was not written from"):
        start_query(f"{tmp_path}/second")


def test_idle_feed_triggers_dropouts_and_status_is_readable_while_running(
    spark, tmp_path
):
    store = f"{tmp_path}/store"
    checkpoint = f"{tmp_path}/state"
    clock_marker = tmp_path / "later"
    feed = Feed(
        land(
            tmp_path / "in", make_overheat_messages("pump", 0, 1_000), MESSAGES_SCHEMA
        ),
        every="1 second",
    )
    start_query = partial(
        service.start_service, spark, feed, store, f"{tmp_path}/rejects", checkpoint
    )
    query = start_query(
        clock=lambda wall_time: 50_000 if clock_marker.exists() else 0, sink="history"
    )
    try:
        clock_marker.touch()
        service.await_sweeps(query)
        assert to_tuples(monitor.read_status(spark, checkpoint)) == [
            (3, 3, 0.1, 1, "parquet", 60_000)
        ]
        stats = (
            "pump",
            "north",
            "rpm",
            3,
            121.0,
            120.0,
            122.0,
            0.82,
            60_000,
            3_000,
            True,
        )
        assert to_tuples(monitor.read_series(spark, checkpoint, "pump", "rpm")) == [
            stats
        ]
        assert to_tuples(monitor.read_devices(spark, checkpoint, "north")) == [
            (*stats, 1)
        ]
        assert monitor.read_devices(spark, checkpoint, "south").isEmpty()
    finally:
        query.stop()
    stored = AlertHistory(spark, store).read().select("pattern", "ts")
    assert_same_rows(
        stored, [("OVERHEAT", 3_000), ("DROPOUT", 40_000), ("DROPOUT", 50_000)]
    )


def test_state_update_writes_only_changed_series(spark, tmp_path):
    state = DetectorState(spark, str(tmp_path), DetectorSettings())
    fleet_df = frames.readings(spark, **{f"m{n}": [1, 2, 3] for n in range(200)})
    update_df = frames.make_df(
        spark, [(999, "m7", "s", "temperature_c", 4.0, 4_000, 4_000)], READINGS_SCHEMA
    )
    for batch_id, (readings, expected_total) in enumerate(
        [(fleet_df, 600), (update_df, 602)]
    ):
        state.save(state.advance(readings), batch_id)
        assert count_rows_on_disk(tmp_path) == expected_total
    window = (
        state.series().filter("device_id = 'm7'").select("window_count", "window_mean")
    )
    assert to_tuples(window) == [(4, 2.5)]


def test_tick_compaction_preserves_window_state(spark, tmp_path):
    settings = DetectorSettings(window_millis=40_000)
    alerts = []
    state = DetectorState(spark, str(tmp_path), settings, max_changes=2)
    for batch_id, batch in enumerate([ROWS[:9], ROWS[9:24], ROWS[24:26], ROWS[26:]]):
        step = state.advance(frames.make_df(spark, batch, READINGS_SCHEMA))
        alerts += to_tuples(step.alerts)
        state.save(step, batch_id)
    assert_same_rows(
        detect_patterns(frames.make_df(spark, ROWS, READINGS_SCHEMA), settings), alerts
    )
    assert sorted(path.name for path in (tmp_path / "ticks").iterdir()) == [
        "commit=2",
        "commit=3",
    ]


def test_live_store_stays_bounded_and_batch_retries_are_idempotent(spark, tmp_path):
    for batch_id in range(6):
        land(
            tmp_path / "in",
            [frames.make_alert("pump", 6 * n + batch_id) for n in range(5)],
            ALERTS_SCHEMA,
        )
    feed = Feed(f"{tmp_path}/in", max_files=1)
    store = tmp_path / "store"
    for _ in range(2):
        live_alerts.start_retention(
            spark, feed, store, f"{tmp_path}/state", 2
        ).awaitTermination()
    live_store = LiveAlerts(spark, store, 2, "other")
    for _ in range(2):
        live_store.append(frames.alerts(spark, [frames.make_alert("old", 3)]), 0)
    retained = live_store.read().select("position", "ts", "alerts_fired")
    assert_same_rows(retained, [(1, 29, 31), (2, 28, 31)])
    assert count_rows_on_disk(store) == 6


def test_compaction_expires_rows_and_deletes_files_without_affecting_writers(
    spark, tmp_path, monkeypatch
):
    history = AlertHistory(spark, tmp_path, "one")
    cutoff_ts = DAY_MILLIS + 1
    batches = [
        [
            frames.make_alert(f"m{n}", ts + n)
            for ts in (-(2**62), 0, DAY_MILLIS, 2 * DAY_MILLIS)
        ]
        for n in (0, 1)
    ]
    for batch_id, rows in enumerate(batches):
        history.append(frames.alerts(spark, rows), batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            folders.Folder, "discard", Mock(side_effect=OSError("simulated crash"))
        )
        upkeep.compact_history(spark, tmp_path)
    assert_same_rows(history.read().drop("alert_date"), sum(batches, []))

    last_day_files = list(
        tmp_path.glob("writer=merged/*/alert_date=1970-01-03/*/*.parquet")
    )
    late_alert = frames.make_alert("late", DAY_MILLIS + 5)
    history.append(frames.alerts(spark, [late_alert]), 2)
    for _ in range(2):
        assert upkeep.compact_history(spark, tmp_path, cutoff_ts) == []
        history.append(frames.alerts(spark, [late_alert]), 2)
    retained = [row for row in [*sum(batches, []), late_alert] if row[-1] >= cutoff_ts]
    assert_same_rows(history.read().drop("alert_date"), retained)
    assert (history.alerts_fired(), count_rows_on_disk(tmp_path)) == (9, len(retained))
    assert len(last_day_files) == 1 and last_day_files[0].exists()


def test_concurrent_merges_do_not_lose_or_duplicate_rows(spark, tmp_path):
    history = AlertHistory(spark, tmp_path)
    rows = [frames.make_alert("pump", ts) for ts in (1, DAY_MILLIS)]

    def compact_during_merge(alerts):
        merged = frames.alerts(spark, to_tuples(alerts))
        history.append(frames.alerts(spark, rows))
        history.compact()
        return merged

    history.append(frames.alerts(spark, rows[:1]))
    history.merge(compact_during_merge)
    assert_same_rows(history.read().drop("alert_date"), [rows[0], *rows])


def test_fully_expired_history_preserves_alert_count_and_commit_ids(spark, tmp_path):
    history = AlertHistory(spark, tmp_path)
    alerts = frames.alerts(spark, [frames.make_alert("pump", 1)])
    history.append(alerts, 5)
    history.compact(expire_before=2)
    history.append(alerts, 5)
    assert (
        history.alerts_fired(),
        history.read().count(),
        count_rows_on_disk(tmp_path),
    ) == (1, 0, 0)


def test_superseded_files_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path, monkeypatch
):
    history = AlertHistory(spark, tmp_path)
    alerts = frames.alerts(spark, [frames.make_alert("pump", 1)])
    history.append(alerts)
    with monkeypatch.context() as another_run:
        another_run.setattr(folders, "_published", set())
        assert upkeep.compact_history(spark, tmp_path) == [
            f"{tmp_path}/writer=batch/commit=0"
        ]
    assert (history.read().count(), count_rows_on_disk(tmp_path)) == (1, 2)
    history.append(alerts)
    assert (
        history.read().count(),
        count_rows_on_disk(tmp_path),
        history.superseded(),
    ) == (2, 2, [])


def test_alert_page_prunes_date_partitions(spark, tmp_path, capsys):
    timestamps = [2**62, *(day * DAY_MILLIS for day in range(9, 0, -1)), -(2**62)]
    history = AlertHistory(spark, tmp_path)
    history.append(
        frames.alerts(spark, [frames.make_alert("pump", ts) for ts in timestamps])
    )
    for limit in (11, 3, 2):
        page = serving.alert_page(spark, tmp_path, limit=limit)
        assert [row.ts for row in sorted(page.collect())] == timestamps[:limit]
    page.explain("formatted")
    assert ">= 1970-01-10" in capsys.readouterr().out.partition("PartitionFilters")[2]


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(spark, tmp_path):
    messages = [
        as_message(ROWS[0]),
        (1, "telemetry/north", b'{"value": 2}', 7),
        make_malformed_message(2, 8),
    ]
    output = f"{tmp_path}/readings"
    quarantine = f"{tmp_path}/quarantine"
    loading.load_messages(
        spark, land(tmp_path / "in", messages, MESSAGES_SCHEMA), output, quarantine
    )
    replay = partial(
        loading.replay_quarantine, spark, quarantine, output, "telemetry/#"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            loading.decoding, "rejected", Mock(side_effect=OSError("simulated crash"))
        )
        replay()
    for _ in range(2):
        replay()
        readings = (
            open_readings_table(spark, output)
            .read()
            .select("seq", "device_id", "value")
        )
        assert_same_rows(readings, [(0, "fan", 1.0), (1, "unknown", 2.0)])
        quarantined = (
            open_quarantine_table(spark, quarantine)
            .read()
            .select("seq", "reason", "payload")
        )
        assert to_tuples(quarantined) == [(2, "malformed", b"{bad")]


def test_replay_finds_only_valid_batch_boundary_or_logs_that_none_exists(spark, caplog):
    def get_batch_sizes(seq_expr):
        events = spark.range(10_000).selectExpr(
            "id AS arrival_ts", f"{seq_expr} AS seq"
        )
        counts = events.groupBy(Replay.in_arrival_order(events).instalment + 0).count()
        return sorted(to_tuples(counts))

    assert get_batch_sizes("IF(id < 777, -id, 99999 - id)") == [(0, 777), (1, 9_223)]
    assert get_batch_sizes("-id") == [(0, 10_000)]
    assert "allow 1 of 2 instalments" in caplog.text
