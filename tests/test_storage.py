"""Tests for commit-based tables, the alert history and other sources."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from millwatch.plans import history as history_plans
from millwatch.schemas import READINGS_SCHEMA
from millwatch.sources import folders
from millwatch.sources.committed import AppendTable, SnapshotTable, UpsertTable
from millwatch.sources.history import AlertHistory
from millwatch.sources.tables import read_table, write_table
from tests import frames
from tests.brute_force import records
from tests.checking import assert_same_rows, to_tuples

PAIRS_SCHEMA = "name STRING, number BIGINT"


def make_pairs_df(spark, *rows):
    return frames.make_df(spark, rows, PAIRS_SCHEMA)


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path, PAIRS_SCHEMA)
    failing_df = spark.range(0, 9, 1, 3).select(
        assert_true(col("id") < 8).cast("string"), "id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df.toDF("name", "number"), -1)
    assert table.last_commit() is None and table.read().isEmpty()

    table.append(make_pairs_df(spark, ("a", 1)), -1, {"seen": 1})
    table.append(make_pairs_df(spark, ("b", 2)), -1, {"seen": 2})
    assert to_tuples(table.read()) == [("a", 1)] and table.note() == {"seen": 1}


def test_snapshot_table_deletes_only_old_snapshots_from_current_run(
    spark, tmp_path, monkeypatch
):
    SnapshotTable(spark, tmp_path, PAIRS_SCHEMA).replace(
        make_pairs_df(spark, ("earlier run", 0)), 0
    )
    monkeypatch.setattr(folders, "_published", set())
    table = SnapshotTable(spark, tmp_path, PAIRS_SCHEMA)
    for commit_id in range(1, 6):
        table.replace(make_pairs_df(spark, ("a", commit_id)), commit_id)
    assert to_tuples(table.read()) == [("a", 5)]
    assert table.commits() == [0, 3, 4, 5]


def test_upserts_replace_all_rows_of_a_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, PAIRS_SCHEMA, ["name"], max_changes=2)
    expected = {}
    for commit_id, names in enumerate(["aab", "c", "a", "bb", "", "cd"]):
        table.upsert(
            make_pairs_df(spark, *((name, commit_id) for name in names)),
            commit_id,
            {"last": names},
        )
        expected |= {name: [(name, commit_id)] * names.count(name) for name in names}
        assert_same_rows(table.read(), sum(expected.values(), []))
        assert table.note() == {"last": names}
    table.upsert(make_pairs_df(spark, ("stale", 0)), 2)
    assert_same_rows(
        table.read_keys(make_pairs_df(spark, ("b", 0), ("stale", 0))), expected["b"]
    )


def test_history_is_partitioned_by_date_and_sorted_by_device_then_ts_desc(
    spark, tmp_path
):
    day_millis = 86_400_000
    rows = [
        frames.make_alert(device, ts)
        for ts in (5, day_millis + 1, 7, day_millis, 6)
        for device in "ba"
    ]
    AlertHistory(spark, tmp_path).append(frames.alerts(spark, rows))
    first_day_files = sorted(tmp_path.glob("**/alert_date=1970-01-01/*/*.parquet"))
    stored = [
        row
        for file in first_day_files
        for row in to_tuples(pq.read_table(file, columns=["device_id", "ts"]))
    ]
    assert stored == [(device, ts) for device in "ab" for ts in (7, 6, 5)]


def test_history_commit_ids_are_scoped_per_writer(spark, tmp_path):
    for writer in ("one", "other"):
        AlertHistory(spark, tmp_path, writer).append(
            frames.alerts(spark, [frames.make_alert(writer, 1)]), 0
        )
    assert {
        row.device_id for row in AlertHistory(spark, tmp_path).read().collect()
    } == {"one", "other"}


def test_add_missing_compares_full_rows_and_duplicate_counts(spark, tmp_path):
    duplicate = frames.make_alert("a", 1)
    undated = frames.make_alert("a", 2**62)
    same_id = frames.make_alert("a", 1, severity="INFO")
    history = AlertHistory(spark, tmp_path)
    history.append(frames.alerts(spark, [duplicate, undated, undated]))
    for _ in range(2):
        history.add_missing(
            frames.alerts(spark, [duplicate, duplicate, same_id, undated])
        )
    assert_same_rows(
        history.read().drop("alert_date"),
        [duplicate, duplicate, same_id, undated, undated],
    )


def test_documents_round_trip_in_the_wire_format(spark, data_dir):
    loaded = to_tuples(history_plans.alert_documents(spark, data_dir))
    source = records(data_dir, "alert_log")
    assert sorted(repr(row[:-1]) for row in loaded) == sorted(
        repr(tuple(row)) for row in source
    )
    field_names = (
        "alertId deviceId site metric pattern severity triggerValue threshold consecutiveCount "
        "windowMean ts"
    )
    non_finite_to_json = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    for *values, document in loaded:
        assert json.loads(document) == {
            n: non_finite_to_json.get(repr(v), v)
            for n, v in zip(field_names.split(), values)
        }


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    invalid_df = (
        frames.readings(spark, a=[1]).drop("site").withColumn("ts", lit("noon"))
    )
    write_table(invalid_df, f"{tmp_path}/flawed")
    with pytest.raises(
        ValueError, match="site must be string but is missing; ts must be bigint"
    ):
        read_table(spark, f"{tmp_path}/flawed", READINGS_SCHEMA)


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(make_pairs_df(spark), str(tmp_path))
