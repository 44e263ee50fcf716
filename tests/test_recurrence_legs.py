"""Tests that tasks stay small when a recurrence must process its slices sequentially."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import accumulate

from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from millwatch.primitives import recurrence
from millwatch.primitives.slices import in_slices
from tests.checking import assert_same_rows
from tests.frames import groups_cut_above


def test_full_history_recurrence_is_exact_and_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "_ROWS_PER_LEG", 5_000, raising=False)
    rows_per_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def advance(state, ids):
        context = TaskContext.get()
        rows_per_task.add(
            Counter({(context.stageId(), context.partitionId()): len(ids)})
        )
        return [ids.cumsum() + sum(state or ())]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with groups_cut_above(session, 2_000):
        df = session.range(20_000).selectExpr("id", "id < 3000 AS key")
        slices = replace(in_slices(df, ["key"], ["id"]), tasks=8)
    totals = recurrence.with_state(
        slices, recurrence.Recurrence(("id",), "total: BIGINT", advance)
    )
    expected = [*accumulate(range(3_000)), *accumulate(range(3_000, 20_000))]
    assert_same_rows(totals.select("id", "state.total"), list(enumerate(expected)))
    assert max(rows_per_task.value.values()) < 10_000
