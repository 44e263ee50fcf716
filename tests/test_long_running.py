"""Tests that service queries stay cheap regardless of uptime and fleet size."""

from __future__ import annotations

from functools import partial
from unittest.mock import Mock

import pytest

from millwatch.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.sources import folders
from millwatch.sources.history import AlertHistory, StreamedHistory
from millwatch.streaming import keyed, monitor, service
from millwatch.streaming.feed import Feed, Stream
from tests import frames
from tests.brute_force import Reading
from tests.checking import assert_same_rows, to_tuples
from tests.test_recovery import crash_at_last_write, land
from tests.test_service import DAY_MILLIS, make_overheat_messages


def count_appends(store) -> int:
    return sum(
        path.parent.name != "writer=merged" for path in store.glob("writer=*/commit=*")
    )


def test_streaming_history_compacts_appends_without_breaking_open_readers(
    spark, tmp_path
):
    history = StreamedHistory(spark, tmp_path, "live", merge_after=2)
    rows = [frames.make_alert("pump", n // 2 * DAY_MILLIS // 2) for n in range(7)]
    for i, row in enumerate(rows):
        snapshot_df = history.read().drop("alert_date")
        for _ in range(2):
            history.append(frames.alerts(spark, [row]), 3 * i)
        assert_same_rows(snapshot_df, rows[:i])
        assert count_appends(tmp_path) <= 4
    history.append(frames.alerts(spark, rows), 0)
    assert_same_rows(history.read().drop("alert_date"), rows)
    assert history.alerts_fired() == len(rows)
    with pytest.raises(ValueError, match="at least 1"):
        StreamedHistory(spark, tmp_path, "live", merge_after=0)


def test_restart_compacts_previous_run_without_deleting_its_files(
    spark, tmp_path, monkeypatch
):
    rows = [frames.make_alert("pump", ts) for ts in range(5)]
    for run_rows in (rows[:2], rows[2:]):
        monkeypatch.setattr(folders, "_published", set())
        history = StreamedHistory(spark, tmp_path, "live", merge_after=2)
        for row in run_rows:
            history.append(frames.alerts(spark, [row]))
    assert_same_rows(history.read().drop("alert_date"), rows)
    assert {f"{tmp_path}/writer=live/commit={n}" for n in (0, 1)} <= set(
        history.superseded()
    )


def test_failed_compaction_is_retried_without_blocking_alerts(
    spark, tmp_path, monkeypatch, caplog
):
    history = StreamedHistory(spark, tmp_path, "live", merge_after=1)
    alerts = frames.alerts(spark, [frames.make_alert("pump", 1)])
    history.append(alerts)
    with monkeypatch.context() as patch:
        patch.setattr(history, "_rewrite", Mock(side_effect=OSError("simulated clash")))
        history.append(alerts)
    assert "simulated clash" in caplog.text
    history.append(alerts)
    writer_counts = history.read_with_writer().groupBy("writer").count()
    assert_same_rows(writer_counts, [("merged", 2), ("live", 1)])


def test_service_compacts_only_completed_batches_to_keep_dashboard_consistent(
    spark, tmp_path
):
    store, _, state_dir = paths = [
        f"{tmp_path}/{name}" for name in ("store", "rejects", "state")
    ]
    options = {"clock": None, "sink": "history", "merge_after": 1}
    start = partial(
        service.start_service, spark, Feed(f"{tmp_path}/in"), *paths, **options
    )

    def get_dashboard_device_ids() -> set[str]:
        alerts = monitor.read_dashboard(spark, state_dir).filter("section = 'alerts'")
        return {row.device_id for row in alerts.collect()}

    land(tmp_path / "in", make_overheat_messages("pump", 0, 1_000), MESSAGES_SCHEMA)
    start().awaitTermination()
    land(tmp_path / "in", make_overheat_messages("fan", 3, 4_000), MESSAGES_SCHEMA)
    with crash_at_last_write(StreamedHistory.append, StreamedHistory, after=True):
        start().awaitTermination()
    assert get_dashboard_device_ids() == {"pump"}
    start().awaitTermination()
    assert get_dashboard_device_ids() == {"pump", "fan"}
    history_df = AlertHistory(spark, store).read_with_writer()
    merge_status_df = history_df.selectExpr("device_id", "writer = 'merged'")
    assert_same_rows(merge_status_df, [("pump", True), ("fan", False)])


def test_series_lookup_reads_one_partition_and_matches_device_list(spark, tmp_path):
    fleet = [
        Reading(n, f"m{n}é", "s", "rpm", 1.0 * n, 1 + 9_000 * n, 9_000 * n)
        for n in range(6)
    ]
    readings = spark.readStream.schema(READINGS_SCHEMA).parquet(
        land(tmp_path / "in", fleet)
    )
    *_, state_dir = paths = [
        f"{tmp_path}/{name}" for name in ("store", "rejects", "state")
    ]
    service.start_service(
        spark, Stream(readings), *paths, clock=None
    ).awaitTermination()
    device_rows = to_tuples(monitor.read_devices(spark, state_dir).drop("position"))
    assert sorted(row[-1] for row in device_rows) == [False] * 4 + [True] * 2
    for row in device_rows:
        assert to_tuples(monitor.read_series(spark, state_dir, row[0], "rpm")) == [row]
    assert monitor.read_series(spark, state_dir, "m0é").isEmpty()

    partitions_read = spark.sparkContext.accumulator(0)

    def count_partitions(batches):
        partitions_read.add(1)
        return batches

    keys = keyed.read_state(spark, state_dir, 0, stateVarName="series").select("key.*")
    result_df = keyed.read_single_series(
        keys.mapInArrow(count_partitions, keys.schema), "m3é", "rpm"
    )
    assert (to_tuples(result_df), partitions_read.value) == ([("m3é", "rpm")], 1)
