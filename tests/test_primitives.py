"""Correctness and scalability tests for the core primitives."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from millwatch import workspace
from millwatch.functions.numbers import round_half_up
from millwatch.functions.text import is_blank, is_blank_argument, format_decimal
from millwatch.operators import alert_feed, causes
from millwatch.plans import detection, fleet, history
from millwatch.primitives import joins, neighbours, scans
from millwatch.primitives.components import connected_components
from millwatch.primitives.planning import repartition_if_small
from millwatch.primitives.recurrence import (
    Recurrence,
    latch,
    with_linear_recurrence,
    with_state,
)
from millwatch.primitives.slices import SLICE_COLUMN, in_slices
from millwatch.primitives.spans import join_within
from millwatch.sources.tables import write_table
from tests import brute_force, frames
from tests.checking import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
)
from tests.frames import groups_cut_above


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_key_is_split_evenly_despite_constant_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 300)
    df = spark.range(90_000).select(
        key.alias("key"), lit(7).alias("ts"), (col("id") ** 3).alias("seq")
    )
    with groups_cut_above(spark, 16_000):
        slices = in_slices(df, ["key"], ["ts", "seq"])
    sizes = to_tuples(slices.rows.groupBy("key", SLICE_COLUMN).count())
    assert max(size for _, _, size in sizes) < 2_500
    assert sum(key >= 0 for key, _, _ in sizes) == 200


def test_materialised_hot_groups_are_scanned_without_rereading_source(spark, tmp_path):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 30)
    source_df = write_table(
        spark.range(900).withColumn("key", key), f"{tmp_path}/source"
    )
    with groups_cut_above(spark, 100):
        slices = in_slices(source_df, ["key"], ["id"]).set_aside()
    assert_same_rows(slices.with_slice(source_df), to_tuples(slices.rows))
    numbered = slices.scan(position=scans.row_number())
    hot_df = numbered.rows.where(numbered.is_cut)
    assert hot_df.inputFiles() and set(hot_df.inputFiles()).isdisjoint(
        source_df.inputFiles()
    )
    assert_same_rows(
        hot_df.select("id", "position"), [(3 * n, n + 1) for n in range(300)]
    )


def test_context_exit_deletes_only_its_own_work_tables(spark):
    def files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    existing_df = workspace.as_work_table(spark.range(3))
    with pytest.raises(InterruptedError), workspace.freeing_work_tables():
        outer_df = workspace.as_work_table(existing_df)
        with workspace.freeing_work_tables():
            inner_df = workspace.as_work_table(outer_df)
            result_df = write_table(
                inner_df, workspace.new_work_folder(spark, "result")
            )
        assert files_exist(outer_df) and not files_exist(inner_df)
        raise InterruptedError
    assert not files_exist(outer_df) and existing_df.count() == result_df.count() == 3


def test_scans_cover_whole_groups_across_slices(spark, any_slicing):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("aaab"),
            n,
            rng.randrange(99),
            rng.choice([None] * 5 + [n * 7 % 11]),
        )
        for n in range(60)
    ]
    number_col = col("number")
    sparse_col = col("rare")
    df = frames.make_df(
        spark, rows, "key STRING, seq BIGINT, number BIGINT, rare BIGINT"
    )
    scanned = in_slices(df, ["key"], ["seq"]).scan(
        a=scans.row_number(),
        b=scans.running_max(sparse_col),
        c=scans.running_last(sparse_col),
        d=scans.remaining_min(sparse_col),
        e=scans.lag(number_col),
        f=scans.lead(number_col),
        g=scans.group_sum(number_col),
    )
    expected = []
    for group in brute_force.group_by(rows, lambda row: row[0]).values():
        numbers = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            prefix, suffix = (
                [r[3] for r in part if r[3] is not None]
                for part in (group[: i + 1], group[i:])
            )
            sparse_aggs = (
                max(prefix, default=None),
                prefix[-1] if prefix else None,
                min(suffix, default=None),
            )
            expected.append(
                (
                    *row,
                    i + 1,
                    *sparse_aggs,
                    numbers[i],
                    numbers[i + 2],
                    sum(numbers[1:-1]),
                )
            )
    assert_same_rows(scanned.rows.drop(SLICE_COLUMN), expected)


def test_full_history_recurrence_is_exact_across_slices(spark):
    total = Recurrence(
        ("id",), "total: BIGINT", lambda state, n: [n.cumsum() + sum(state or ())]
    )
    with groups_cut_above(spark, 2):
        slices = in_slices(spark.range(30), [], ["id"])
    expected = list(enumerate(accumulate(range(30))))
    assert_same_rows(with_state(slices, total).select("id", "state.total"), expected)
    linear_df = with_linear_recurrence(slices, "total", lit(1), col("id"))
    assert_same_rows(linear_df.select("id", col("total").cast("long")), expected)


def test_rows_processed_for_flatlined_series_do_not_grow_with_slice_count(spark):
    rows_processed = spark.sparkContext.accumulator(0)
    heartbeat = latch(
        "id: BIGINT", lambda state, incoming: incoming[0] - state[0] >= 37
    )

    def advance_spy(state, ids):
        rows_processed.add(len(ids))
        return heartbeat.advance(state, ids)

    with groups_cut_above(spark, 800):
        slices = in_slices(spark.range(10_000), [], ["id"])
    state_df = with_state(slices, replace(heartbeat, advance=advance_spy)).select(
        "id", "state.id"
    )
    assert len(slices.cuts.records) > 100
    assert sorted(state_df.collect()) == [(n, n - n % 37) for n in range(10_000)]
    assert rows_processed.value <= 4 * 10_000


@pytest.mark.parametrize("threshold", [0, 2, 9, 60])
def test_latch_handles_short_and_long_runs(threshold):
    values = np.random.default_rng(threshold).integers(-1, 2, 20_000).cumsum()
    rule = latch(
        "value: BIGINT", lambda state, incoming: abs(incoming[0] - state[0]) > threshold
    )
    expected = accumulate(
        [5, *values], lambda acc, v: v if abs(v - acc) > threshold else acc
    )
    assert rule.advance((5,), values)[0].tolist() == list(expected)[1:]


def test_knn_searches_few_cells_for_rare_kind_or_skewed_owner(spark, monkeypatch):
    rng, visits = random.Random(3), []
    points = [[rng.random(), rng.random()] for _ in range(4_000)]
    owners = (
        "hot" if point[0] < 0.2 else f"m{n % 50}" for n, point in enumerate(points)
    )
    candidate_rows = [
        ("rare" if n < 3 else "usual", owner, n, points[n])
        for n, owner in enumerate(owners)
    ]
    probe_rows = [
        (kind, "hot", n, [0.15, 0.5])
        for n, kind in enumerate(["rare", "usual", "unknown"])
    ]
    schema = "kind STRING, owner STRING, id BIGINT, vector ARRAY<DOUBLE>"
    original_search = neighbours._search_cells

    def search_spy(probes, *args):
        visits.extend(row.id for row in probes.collect())
        return original_search(probes, *args)

    monkeypatch.setattr(neighbours, "_search_cells", search_spy)
    probes, candidates = (
        spark.createDataFrame(rows, schema) for rows in (probe_rows, candidate_rows)
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        probes, candidates, 5, cell_rows=16
    )
    expected = []
    for kind, owner, probe_id, vector in probe_rows:
        distances = [
            (math.dist(vector, v), n)
            for k, o, n, v in candidate_rows
            if k == kind and o != owner
        ]
        expected += [
            (probe_id, rank, n) for rank, (_, n) in enumerate(sorted(distances)[:5], 1)
        ]
    assert_same_rows(neighbours_df.select("probe_id", "position", "id"), expected)
    assert visits.count(0) == visits.count(2) == 1 and visits.count(1) < 256 / 3


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 520)), (7, 7)]
    expected = [(node, 0) for node in chain] + [
        (node, 500) for node in [*range(500, 520), 999]
    ]
    assert_same_rows(
        connected_components(frames.make_df(spark, edges, "a BIGINT, b BIGINT")),
        expected,
    )


def test_site_wide_outages_link_all_devices_without_pairwise_join(spark):
    num_devices = 60_000
    pair_outage_ts = 1_000_000 + floor(col("id") / 2)
    alerts = spark.range(num_devices).select(
        format_string("fan-%05d", "id").alias("device_id"),
        explode(array(lit(0), lit(100_000), pair_outage_ts)).alias("ts"),
        *(
            lit(text).alias(c)
            for c, text in [("site", "s"), ("pattern", "DROPOUT"), ("severity", "")]
        ),
    )
    groups = (
        causes.find_cofailure_groups(alerts)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert to_tuples(groups) == [
        ("fan-00000", num_devices, num_devices - 1, num_devices)
    ]


def test_large_outages_with_little_overlap_avoid_pair_explosion(spark, monkeypatch):
    side = 100
    pair_counts = []
    original_meetings = causes._meetings

    def meetings_spy(*args):
        df = original_meetings(*args)
        pair_counts.extend(
            row["count"] ** 2 for row in df.groupBy("meeting").count().collect()
        )
        return df

    monkeypatch.setattr(causes, "_meetings", meetings_spy)
    # Devices form a grid with one outage per row and one per column. Only two devices share both.
    dropouts = [
        (n, outage) for n in range(side**2) for outage in (n // side, side + n % side)
    ]
    dropouts += [("twin", 0), ("twin", side), ("twin", 999), (7, 999)]
    alerts = (
        frames.make_alert(str(device), 60_000 * outage, "DROPOUT")
        for device, outage in dropouts
    )
    groups = causes.find_cofailure_groups(frames.alerts(spark, alerts))
    assert_same_rows(groups, [("0", "0", 3, 1), ("7", "0", 3, 1), ("twin", "0", 3, 2)])
    assert sum(pair_counts) < 3 * side**2


def test_aqe_splits_skewed_key_when_joining_aggregates(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 40_000, 1, 4).withColumn(
        "key", expr("IF(id % 20 = 0, id, -1)")
    )
    joined_df = joins.join_aggregates(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_prefilter_is_skipped_above_broadcast_key_limit(spark, monkeypatch):
    df = spark.range(10)
    assert joins.prefilter(df, spark.range(3), ["id"]).count() == 3
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 2)
    assert joins.prefilter(df, spark.range(3), ["id"]) is df


def test_range_join_matches_points_to_containing_spans(spark):
    points = [("k", ts) for ts in (-(2**63), -9, -1, 0, 1, 7, 8, 9, 2**63 - 1)]
    spans = [("k", start, end) for _, start in points for _, end in points]
    joined_df = join_within(
        frames.make_df(spark, points, "key STRING, ts BIGINT"),
        frames.make_df(spark, spans, "key STRING, start_ts BIGINT, end_ts BIGINT"),
        ["key"],
    )
    assert_same_rows(
        joined_df,
        [(*span, ts) for span in spans for _, ts in points if span[1] <= ts < span[2]],
    )


@pytest.mark.parametrize("query", [detection.rolling_stats, detection.spike_alerts])
def test_windows_and_rules_use_one_shuffle_and_no_python_udfs(
    spark, data_root, capsys, query
):
    operators = get_query_plan(query(spark, data_root / "sf0.001"), capsys).split(
        "\n\n"
    )[0]
    assert operators.count("Exchange") == 1
    assert not any(word in operators for word in ("Python", "Arrow", "Pandas", "Join"))


def test_device_stats_plan_has_no_window_or_sort_merge_join(spark, data_root, capsys):
    operators = get_query_plan(
        fleet.device_stats(spark, data_root / "sf0.001"), capsys
    ).split("\n\n")[0]
    assert "Window" not in operators and "SortMergeJoin" not in operators


def test_device_stats_match_reference_without_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)
    assert_same_table(
        fleet.device_stats(spark, awkward_dir),
        run_reference_sql("device_stats", awkward_dir),
    )


def test_predicate_pushdown_and_column_pruning(spark, data_root, capsys):
    data_dir = data_root / "sf0.001"
    assert "EqualTo(device_id,turbine-0)" in get_query_plan(
        history.filter_alerts(spark, data_dir), capsys
    )
    assert "EqualTo(device_id,turbine-0)" in get_query_plan(
        fleet.series_stats(spark, data_dir), capsys
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        history.newest_alerts(spark, data_dir), capsys
    )
    assert "site:string" not in get_query_plan(
        detection.run_lengths(spark, data_dir), capsys
    )


def test_alert_feed_applies_limits_and_filters(spark):
    rows = [
        frames.make_alert(f"m{n % 2}", n, "SPIKE" if n % 3 else "OVERHEAT")
        for n in range(600)
    ]
    alerts = frames.alerts(spark, rows)
    assert [
        alert_feed.get_recent_alerts(alerts, limit=limit).count()
        for limit in (None, 0, 9_999)
    ] == [50, 1, 500]
    assert [
        row.ts
        for row in alert_feed.get_recent_alerts(alerts, "m1", "critical", 3).collect()
    ] == [597, 591, 585]
    assert alert_feed.matching(alerts, " ", "").count() == 600


def test_rounding_and_decimal_formatting(spark):
    numbers = [0.125, -0.125, 1.005, -0.001, 30_000.0, 1e22, math.pi]
    df = frames.make_df(spark, [(number,) for number in numbers], "number DOUBLE")
    formatted = to_tuples(df.select(format_decimal(round_half_up(col("number")))))
    assert [text for (text,) in formatted] == [
        "0.13",
        "-0.12",
        "1",
        "0",
        "30000",
        "1" + "0" * 22,
        "3.14",
    ]


def test_only_breaking_whitespace_counts_as_blank(spark):
    texts = [chr(code_point) * 2 for code_point in range(0x3100)] + [
        "",
        " x",
        "x ",
        "\n",
    ]
    df = frames.make_df(spark, [(text,) for text in texts], "text STRING")
    blank_texts = {row.text for row in df.where(is_blank(col("text"))).collect()}
    assert (
        blank_texts
        == set(filter(brute_force.is_blank, texts))
        == set(filter(is_blank_argument, texts))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_single_row_group_is_repartitioned_across_cores_regardless_of_file_splits(
    spark, tmp_path
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.range(0, 50_000, numPartitions=1).write.parquet(f"{tmp_path}/table")
    small_df = session.read.parquet(f"{tmp_path}/table")
    assert (
        repartition_if_small(small_df).select(spark_partition_id()).distinct().count()
        == cores
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    large_df = session.read.parquet(f"{tmp_path}/table")
    assert repartition_if_small(large_df) is large_df
