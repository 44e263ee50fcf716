"""Recurrences, in which each row's state depends on the previous row's state.

Window functions cannot express these, so sorted rows stream through NumPy code in Arrow batches
without loading a whole group into memory. The slices of a hot group run in parallel, each starting
from the previous slice's exit state. However that state is resolved, the work is linear in the
number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lead, lit, row_number
from pyspark.sql.pandas.types import to_arrow_type

from millwatch.primitives.slices import SLICE_COLUMN, Slices
from millwatch.workspace import as_work_table, materialize

# Runs up to this length are found by a vectorized search over all rows; longer ones individually.
_SHORT_RUN = 16
_FIRST_WINDOW, _LAST_WINDOW = 128, 8_192
# Approximate number of rows one task sorts when slices must be processed sequentially.
_ROWS_PER_LEG = 2_000_000


@dataclass(frozen=True)
class Recurrence:
    """A state transition applied to consecutive rows.

    Attributes:
        inputs: the non-null numeric columns that the transition reads.
        state_fields: the state schema, e.g. ``"level: DOUBLE, since: BIGINT"``.
        advance: takes the previous state (None at the start of a group) and one array per input,
            and returns one array per state field.
    """

    inputs: tuple[str, ...]
    state_fields: str
    advance: Callable[..., Sequence[np.ndarray]]


def with_state(
    slices: Slices, recurrence: Recurrence, entry_states: DataFrame | None = None
) -> DataFrame:
    """Add ``state``: the state of the recurrence after each row.

    ``entry_states`` supplies the ``entry`` state of each slice of the hot groups, for callers that
    can compute it more directly than `_resolve_entry_states`.
    """
    rows = slices.distributed_rows()
    if slices.cuts:
        entry_states = (
            _resolve_entry_states(slices, recurrence)
            if entry_states is None
            else entry_states
        )
        rows = slices.attach(rows, entry_states)
    return _run_recurrence(slices, rows, recurrence)


def with_linear_recurrence(
    slices: Slices, name: str, factor: Column, offset: Column
) -> DataFrame:
    """Add a column computed as ``factor * previous + offset``, with ``previous`` initially 0.

    A slice's steps compose into a single linear step, so entry states come from running the same
    recurrence over one row per slice.
    """
    terms = {"factor": factor.cast("double"), "offset": offset.cast("double")}
    slices = slices.transform(lambda rows: rows.withColumns(terms))
    entry_states = None
    recurrence = Recurrence(
        tuple(terms), "factor: DOUBLE, offset: DOUBLE", _linear_prefix_scan
    )
    if slices.cuts:
        exit_states = _compute_exit_states(
            slices, _select_hot_rows(slices, recurrence), recurrence
        )
        slice_steps = Slices(
            exit_states.select(*slices.partition, "state.*"),
            slices.keys,
            (SLICE_COLUMN,),
        )
        entry_states = _propagate_exit_states(
            slices, with_state(slice_steps, recurrence)
        )
    composed = with_state(slices, recurrence, entry_states)
    return composed.withColumn(name, col("state.offset")).drop("state", *terms)


def latch(state_fields: str, should_replace: Callable[..., np.ndarray]) -> Recurrence:
    """Build a recurrence that carries a row's values forward until a later row replaces them.

    ``should_replace`` takes the latched and the later rows, each as a list of one array per field.
    """

    def advance(state: tuple | None, *columns: np.ndarray) -> list[np.ndarray]:
        prefix_len = 0 if state is None else 1
        if prefix_len:
            columns = [
                np.append(value, column) for value, column in zip(state, columns)
            ]
        latched_indices = _find_latched_rows(
            len(columns[0]),
            lambda *rows: should_replace(*([c[idx] for c in columns] for idx in rows)),
        )
        return [column[latched_indices[prefix_len:]] for column in columns]

    inputs = tuple(field.partition(":")[0].strip() for field in state_fields.split(","))
    return Recurrence(inputs, state_fields, advance)


def iter_growing_ranges(start: int, stop: int) -> Iterator[slice]:
    """Yield consecutive, growing ranges so search cost is proportional to the distance scanned."""
    length = _FIRST_WINDOW
    while start < stop:
        yield slice(start, min(start + length, stop))
        start = start + length
        length = min(4 * length, _LAST_WINDOW)


def _linear_prefix_scan(
    entry: tuple | None, factors: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Compose linear steps with an inclusive prefix scan (Hillis and Steele, 1986)."""
    factors = factors.copy()
    offsets = offsets.copy()
    stride = 1
    if entry is not None:
        offsets[0] += factors[0] * entry[1]
        factors[0] *= entry[0]
    while stride < len(factors):
        offsets[stride:] += factors[stride:] * offsets[:-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return factors, offsets


def _find_latched_rows(
    size: int, should_replace: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the index of the latched row after each row is processed."""
    successors = np.zeros(size, int)
    unresolved = np.arange(size)
    for distance in range(1, min(_SHORT_RUN + 1, size)):
        unresolved = unresolved[unresolved + distance < size]
        is_found = should_replace(unresolved, unresolved + distance)
        successors[unresolved[is_found]] = unresolved[is_found] + distance
        unresolved = unresolved[~is_found]

    def find_far_successor(row: int) -> int:
        for search_range in iter_growing_ranges(row + _SHORT_RUN + 1, size):
            if (is_found := should_replace(row, search_range)).any():
                return search_range.start + int(is_found.argmax())
        return size

    near_successors = successors.tolist()
    latched = [0]
    while latched[-1] < size:
        latched.append(near_successors[latched[-1]] or find_far_successor(latched[-1]))
    return np.repeat(latched[:-1], np.diff(latched))


def _resolve_entry_states(slices: Slices, recurrence: Recurrence) -> DataFrame:
    """Compute each slice's entry state speculatively, then verify it.

    Each slice first runs with no prior state to estimate the next slice's entry state, then reruns
    from its own estimate. If the exit state does not depend on the entry state, this resolves all
    slices in parallel. From a group's first mismatch, the remaining slices run once, sequentially.
    """
    rows = materialize(_select_hot_rows(slices, recurrence))
    estimates = materialize(
        _propagate_exit_states(slices, _compute_exit_states(slices, rows, recurrence))
    )
    seeded_rows = slices.attach(rows, estimates)
    recomputed = _propagate_exit_states(
        slices, _compute_exit_states(slices, seeded_rows, recurrence)
    )
    is_mismatch = ~col("entry").eqNullSafe(col("checked"))
    last_valid = materialize(
        slices.attach(recomputed.withColumnRenamed("entry", "checked"), estimates)
        .where(is_mismatch)
        .groupBy(*slices.keys)
        .agg((F.min(SLICE_COLUMN) - 1).alias(SLICE_COLUMN))
        .dropna()
    )
    if last_valid.isEmpty():
        return estimates

    flagged = slices.attach(
        estimates, last_valid.withColumn("is_last_right", lit(True))
    )
    remaining = flagged.withColumn(
        "remains", F.max("is_last_right").over(slices.across())
    )
    remaining = remaining.where("remains").select(*slices.partition)
    return _correct_entry_states(
        slices, slices.attach(rows, remaining, "inner"), estimates, recurrence
    )


def _correct_entry_states(
    slices: Slices, rows: DataFrame, entry_states: DataFrame, recurrence: Recurrence
) -> DataFrame:
    """Recompute ``entry_states`` sequentially for the slices in ``rows``.

    Each group's first slice must already have the correct entry state. A task processes one chunk
    (``leg``), a bounded run of a group's slices, starting from the previous chunk's exit state.
    """
    size = col("count")
    chunk_col = floor((F.sum(size).over(slices.across()) - size) / _ROWS_PER_LEG).alias(
        "leg"
    )
    chunks = (
        rows.groupBy(*slices.partition).count().select(*slices.partition, chunk_col)
    )
    rows = as_work_table(slices.attach(rows, chunks).sortWithinPartitions("leg"))
    for (chunk_id,) in sorted(rows.select("leg").distinct().collect()):
        chunk_rows = slices.attach(
            rows.where(col("leg") == chunk_id).drop("leg"), entry_states
        )
        exit_states = _compute_exit_states(
            Slices(chunk_rows, slices.keys, slices.order), chunk_rows, recurrence
        )
        entry = coalesce(lag("state").over(slices.across()), "entry").alias("entry")
        entry_states = as_work_table(
            slices.attach(entry_states, exit_states).select(*slices.partition, entry)
        )
    return entry_states


def _select_hot_rows(slices: Slices, recurrence: Recurrence) -> DataFrame:
    columns = dict.fromkeys([*slices.partition, *slices.order, *recurrence.inputs])
    return slices.rows.where(slices.is_cut).select(*columns)


def _compute_exit_states(
    slices: Slices, rows: DataFrame, recurrence: Recurrence
) -> DataFrame:
    """Return the ``state`` after the last row of each slice."""
    is_last = ~lead(SLICE_COLUMN).over(slices.window()).eqNullSafe(col(SLICE_COLUMN))
    rows = rows if slices.is_distributed else slices.distribute(rows)
    last_rows = _run_recurrence(
        slices, rows.withColumn("is_wanted", is_last), recurrence
    )
    return last_rows.select(*slices.keys, SLICE_COLUMN, "state")


def _propagate_exit_states(slices: Slices, exit_states: DataFrame) -> DataFrame:
    return exit_states.select(
        *slices.partition, lag("state").over(slices.across()).alias("entry")
    )


def _run_recurrence(
    slices: Slices, rows: DataFrame, recurrence: Recurrence
) -> DataFrame:
    """Run each slice from its ``entry`` state, if any, and filter on ``is_wanted``, if present."""
    if "entry" not in rows.columns:
        rows = rows.withColumn(
            "entry", lit(None).cast(f"STRUCT<{recurrence.state_fields}>")
        )
    output_cols = [name for name in rows.columns if name != "entry"]
    schema = rows.select(*output_cols, col("entry").alias("state")).schema
    state_type = to_arrow_type(schema["state"].dataType)
    inputs = recurrence.inputs
    advance = recurrence.advance

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            slice_starts = np.flatnonzero(
                batch["opens_slice"].to_numpy(zero_copy_only=False)
            )
            entry_states = dict(
                zip(
                    slice_starts.tolist(), batch["entry"].take(slice_starts).to_pylist()
                )
            )
            columns, segments = [batch[name].to_numpy() for name in inputs], []
            for start, stop in pairwise(sorted({0, *entry_states, len(batch)})):
                if start in entry_states:
                    state = entry_states[start] and tuple(entry_states[start].values())
                with np.errstate(all="ignore"):
                    segments.append(
                        advance(state, *(column[start:stop] for column in columns))
                    )
                state = tuple(field[-1] for field in segments[-1])
            states = pa.StructArray.from_arrays(
                [*map(np.hstack, zip(*segments))], type=state_type
            )
            result = batch.select(output_cols).append_column("state", states)
            yield (
                result.filter(result["is_wanted"])
                if "is_wanted" in output_cols
                else result
            )

    return (
        rows.withColumn("opens_slice", row_number().over(slices.window()) == 1)
        .sortWithinPartitions(*slices.partition, *slices.order)
        .mapInArrow(process_batches, schema)
    )
