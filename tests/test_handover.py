"""Tests that migrating to a new checkpoint produces the same alerts as an uninterrupted run."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.cli import main
from millwatch.jobs import detecting
from millwatch.operators.detection import detect, detect_patterns
from millwatch.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.sources.history import AlertHistory, open_quarantine_table
from millwatch.sources.live_store import LiveAlerts
from millwatch.streaming import detector, handover, monitor, service
from millwatch.streaming.feed import Feed
from tests.checking import assert_same_rows, to_tuples
from tests.frames import make_df
from tests.test_recovery import NOW, ROWS, as_message, crash_at_last_write, land
from tests.test_service import make_malformed_message, make_overheat_messages


def test_handover_resumes_replay_with_clock_and_fewer_partitions(spark, tmp_path):
    store, quarantine, old_checkpoint, new_checkpoint = (
        f"{tmp_path}/{name}" for name in ("store", "bad", "old", "new")
    )
    outputs = {"store": store, "quarantine": quarantine, "sink": "history"}
    start = partial(service.start_service, spark, **outputs)
    rows = [row._replace(seq=2 * row.seq) for row in ROWS]
    input_dir = land(
        tmp_path / "in",
        [*map(as_message, rows[:9]), make_malformed_message(1, 1_000)],
        MESSAGES_SCHEMA,
    )
    start(Feed(input_dir), checkpoint=old_checkpoint, clock=None).awaitTermination()

    path_args = (
        f"--quarantine={quarantine}",
        f"--checkpoint={old_checkpoint}",
        f"--successor={new_checkpoint}",
    )
    main(["hand-over", *path_args, "--partitions=2"])
    assert [
        row["count"]
        for row in monitor.read_series(spark, new_checkpoint, "pump").collect()
    ] == [8]
    with pytest.raises(ValueError, match="handed over"):
        start(Feed(input_dir), checkpoint=old_checkpoint, clock=None)
    with pytest.raises(ValueError, match="prepared for the service"):
        detector.start_pattern_detection(spark, Feed(input_dir), store, new_checkpoint)

    # The new query skips every row in its first micro-batch, which must not count as a dropout.
    land(
        tmp_path / "in",
        [*map(as_message, rows[9:]), make_malformed_message(99, NOW)],
        MESSAGES_SCHEMA,
    )
    feed = Feed(input_dir, max_files=1, every="100 milliseconds")
    now = NOW + 8_000
    job = start(feed, checkpoint=new_checkpoint, clock=lambda _: now)
    try:
        service.await_sweeps(job)
        job.queries[-1].processAllAvailable()
    finally:
        job.stop()
    assert job.queries[0].recentProgress[0].stateOperators[0].numShufflePartitions == 2
    expected = to_tuples(detect(make_df(spark, rows, READINGS_SCHEMA), now))
    assert {row[4] for row in expected} == {"OVERHEAT", "FLATLINE", "SPIKE", "DROPOUT"}
    assert_same_rows(AlertHistory(spark, store).read().drop("alert_date"), expected)
    assert_same_rows(
        open_quarantine_table(spark, quarantine).read().select("seq"), [(1,), (99,)]
    )
    assert monitor.read_status(spark, new_checkpoint).first()[:2] == (
        len(rows),
        len(expected),
    )


def test_handover_is_rejected_after_mid_batch_crash(spark, tmp_path):
    store, quarantine, old_checkpoint, new_checkpoint = (
        f"{tmp_path}/{name}" for name in ("store", "bad", "old", "new")
    )
    feed = Feed(
        land(tmp_path / "in", make_overheat_messages("pump", 0, 1_000), MESSAGES_SCHEMA)
    )
    with crash_at_last_write(LiveAlerts.append, LiveAlerts, after=True):
        service.start_service(
            spark, feed, store, quarantine, old_checkpoint, clock=None
        ).awaitTermination()
    with pytest.raises(ValueError, match="ahead of the state"):
        handover.hand_over(spark, quarantine, old_checkpoint, new_checkpoint)


def test_old_service_cannot_write_alerts_after_handover(spark, tmp_path):
    store, quarantine, old_checkpoint, new_checkpoint = (
        f"{tmp_path}/{name}" for name in ("store", "bad", "old", "new")
    )
    feed = Feed(
        land(
            tmp_path / "in", make_overheat_messages("pump", 0, 1_000), MESSAGES_SCHEMA
        ),
        every="1 second",
    )
    job = service.start_service(
        spark, feed, store, quarantine, old_checkpoint, clock=None
    )
    try:
        job.processAllAvailable()
        handover.hand_over(spark, quarantine, old_checkpoint, new_checkpoint)
        land(tmp_path / "in", make_overheat_messages("fan", 3, 4_000), MESSAGES_SCHEMA)
        with pytest.raises(StreamingQueryException, match="handed over"):
            job.awaitTermination(120)
    finally:
        job.stop()
    assert_same_rows(
        monitor.read_dashboard(spark, new_checkpoint).select(
            "section", "alerts_fired", "device_id"
        ),
        [("summary", 1, None), ("devices", None, "pump"), ("alerts", None, "pump")],
    )


def test_streaming_detector_resumes_runs_and_windows_from_batch_state(spark, tmp_path):
    store, state, checkpoint = (
        f"{tmp_path}/{name}" for name in ("store", "state", "live")
    )
    # Every three readings share a timestamp, so the window migrates as per-timestamp aggregates.
    rows = [row._replace(ts=row.ts // 6_000 * 6_000 + 1) for row in ROWS]
    source = land(tmp_path / "in", rows)
    detecting.detect_new(spark, source, store, state, through_seq=10)
    handover.go_live(spark, store, state, checkpoint, partitions=2)
    with pytest.raises(ValueError, match="handed over"):
        detecting.detect_new(spark, source, store, state)
    with pytest.raises(ValueError, match="in use"):
        handover.go_live(spark, store, state, checkpoint)

    detector.start_pattern_detection(
        spark, Feed(source), store, checkpoint
    ).awaitTermination()
    new_rows = [rows[-1]._replace(seq=100 + n) for n in range(8)]
    land(tmp_path / "in", new_rows)
    detector.start_pattern_detection(
        spark, Feed(source), store, checkpoint
    ).awaitTermination()
    expected = to_tuples(
        detect_patterns(make_df(spark, rows + new_rows, READINGS_SCHEMA)).drop("seq")
    )
    assert len(expected) == 5
    assert_same_rows(AlertHistory(spark, store).read().drop("alert_date"), expected)
