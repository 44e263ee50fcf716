"""Test that a series' backlog in one micro-batch is processed exactly and with bounded memory."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict
from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from millwatch.schemas import PATTERNS
from millwatch.settings import DEFAULT_SETTINGS
from millwatch.streaming import keyed, processors


class FakeValueState:
    """In-memory fake of Spark's ``ValueState``."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def packed(shares: Iterable[dict]) -> Iterator[Row]:
    """Yield the packed input rows for a series, given one dict of columns per upstream task."""
    for columns in shares:
        id_columns = dict.fromkeys(
            ["device_id", "metric", "site"], ["m"] * len(columns["seq"])
        )
        for packed_batch in keyed._pack_batches(
            None, [pa.record_batch(id_columns | columns)]
        ):
            yield from (Row(**record) for record in packed_batch.to_pylist())


def collect_events(processor, *batches: Iterator[Row]) -> list[Row]:
    states = defaultdict(FakeValueState)
    timer_values = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
    processor.init(Mock(getValueState=lambda name, schema: states[name]))
    return [
        event
        for rows in batches
        for event in processor.handleInputRows(("m", "m"), rows, timer_values)
    ]


def measure_peak_bytes(processor, num_readings: int) -> int:
    """Return the peak memory used to process a backlog distributed round-robin across tasks."""
    num_tasks = num_readings // 50_000
    task_seqs = (
        np.arange(task_id, num_readings, num_tasks) for task_id in range(num_tasks)
    )
    partitions = (
        {"seq": seq, "value": seq % 7.0, "ts": 1 + 5 * seq, "arrival_ts": 1 + 5 * seq}
        for seq in task_seqs
    )
    # Warm up Arrow before tracing: it lazily imports modules on the first array conversion.
    pa.array(np.arange(1))
    tracemalloc.start()
    try:
        (received_event,) = collect_events(processor, packed(partitions))
        assert (received_event.amount, received_event.window["count"]) == (
            num_readings,
            12_001,
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pattern_processor_memory_stays_bounded_as_backlog_grows():
    processor = processors.PatternProcessor(DEFAULT_SETTINGS)
    assert measure_peak_bytes(processor, 1_000_000) < 1.5 * measure_peak_bytes(
        processor, 250_000
    )


@pytest.mark.parametrize("seed", range(5))
def test_chunk_size_does_not_affect_events(seed, monkeypatch):
    rng = np.random.default_rng(seed)
    num_readings = 3_000
    base_ts = 10**7 + rng.choice([300, 45_000], num_readings, p=[0.99, 0.01]).cumsum()
    columns = {
        "seq": np.arange(num_readings),
        "site": rng.choice(["north", "south"], num_readings),
        "value": rng.choice(
            [0.0, -0.0, 101.0, 7_000.0], num_readings, p=[0.7, 0.04, 0.25, 0.01]
        ),
        "ts": base_ts - rng.choice([0, 90_000], num_readings, p=[0.8, 0.2]),
        "arrival_ts": base_ts
        + rng.choice([0, -70_000, 70_000], num_readings, p=[0.97, 0.005, 0.025]),
    }
    batch_splits = [
        np.split(rng.permutation(indices), 3) for indices in np.split(columns["seq"], 2)
    ]

    def run_processor() -> list[dict]:
        batches = (
            [
                {name: values[indices] for name, values in columns.items()}
                for indices in splits
            ]
            for splits in batch_splits
        )
        events = collect_events(
            processors.SweepProcessor(DEFAULT_SETTINGS, int), *map(packed, batches)
        )
        return [
            event.asDict() for event in sorted(events, key=lambda event: event.kind)
        ]

    expected_events = run_processor()
    assert {event["kind"] for event in expected_events} == {
        *PATTERNS,
        processors.READINGS_RECEIVED,
    }
    monkeypatch.setattr(keyed, "_ROWS_PER_PACK", 4)
    monkeypatch.setattr(keyed, "_ROWS_PER_STRETCH", 1 + 6 * seed)
    for event, expected in zip(run_processor(), expected_events, strict=True):
        assert event.pop("window", {}) == pytest.approx(
            expected.pop("window", {}), rel=1e-12
        )
        assert event == expected
