"""Prepare readings for Spark's keyed state, and read that state as a DataFrame.

A single task holds each series' state. To avoid shuffling a hot series row by row, each upstream
task packs its readings into binary arrays per series and site, at 32 bytes per reading. The
stateful task processes them one chunk at a time and spills the rest of a backlog to local disk.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import pairwise
from tempfile import SpooledTemporaryFile
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    when,
)

from millwatch.operators import cleaning
from millwatch.schemas import SERIES_KEYS
from millwatch.session import STATE_STORE_CONFIG
from millwatch.settings import LONG_MAX
from millwatch.sources.folders import Folder
from millwatch.streaming.feed import query_checkpoint_path

# Device ID and metric for rows that are not valid readings. Cleaned names are never blank.
PLACEHOLDER_KEY = ""

_PACK_KEY_COLUMNS = (*SERIES_KEYS, "site")
_PACKED_SCHEMA = "device_id STRING, metric STRING, site STRING, samples BINARY"
_SAMPLE_DTYPE = np.dtype(
    [("seq", "<i8"), ("value", "<f8"), ("ts", "<i8"), ("arrival_ts", "<i8")]
)
_PACK_BATCH_ROWS = 250_000
_ROWS_PER_PACK = 1_024
# Bounds memory use: evaluation allocates a few hundred bytes of arrays per reading.
_ROWS_PER_STRETCH = 65_536
# Spark sizes Arrow batches by row count, and 10,000 full packs take hundreds of megabytes.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# The largest epoch millisecond that fits in a Spark timestamp.
_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1_000


class SeriesChunk(NamedTuple):
    """A chunk of consecutive readings from one series.

    Attributes:
        samples: the ``seq, value, ts, arrival_ts`` of each reading, sorted by seq.
        sites: the site of each reading.
        next_arrival: the earliest arrival time in the remaining chunks of the same micro-batch.
    """

    samples: np.ndarray
    sites: np.ndarray
    next_arrival: int


class _SpilledPack(NamedTuple):
    """Metadata for a packed row whose samples were written to the spill file."""

    first_seq: int
    offset: int
    rows: int
    first_arrival: int
    site: str


def group_by_series(
    rows: DataFrame, is_valid: Column, after_seq: int | None = None
) -> GroupedData:
    """Pack a stream of cleaned ``rows`` and group it by series.

    Invalid rows are grouped under `PLACEHOLDER_KEY`. Every row advances the watermark, which tracks
    feed time. The watermark column is then dropped so Spark does not discard late rows. Rows up to
    ``after_seq`` only advance the watermark, so skipping them is not mistaken for an idle feed.
    """
    arrival = least(greatest("arrival_ts", lit(0)), lit(_MAX_TIMESTAMP_MILLIS))
    key_cols = (
        when(is_valid, col(name)).otherwise(PLACEHOLDER_KEY).alias(name)
        for name in _PACK_KEY_COLUMNS
    )
    return (
        rows.select(
            *key_cols, *_SAMPLE_DTYPE.names, timestamp_millis(arrival).alias("arrival")
        )
        .withWatermark("arrival", "0 seconds")
        .drop("arrival")
        .mapInArrow(partial(_pack_batches, after_seq), _PACKED_SCHEMA)
        .groupBy(*SERIES_KEYS)
    )


def group_raw_by_series(raw_df: DataFrame, after_seq: int | None = None) -> GroupedData:
    """Clean a stream of raw readings and apply `group_by_series`."""
    return group_by_series(
        raw_df.withColumns(cleaning.cleaning_expressions()),
        cleaning.is_valid_reading(),
        after_seq,
    )


def unpack(packed_rows: Iterable[Row]) -> Iterator[SeriesChunk]:
    """Unpack a series' unordered packed rows into small chunks sorted by seq.

    Spark cannot sort a stream, so packs are loaded in order of their first seq. Samples that could
    sort after those of an unread pack are carried over to the next chunk.
    """
    with SpooledTemporaryFile(_ROWS_PER_STRETCH * _SAMPLE_DTYPE.itemsize) as spill_file:
        packs = sorted(_spill_pack(row, spill_file) for row in packed_rows)
        arrivals = [LONG_MAX, *(pack.first_arrival for pack in reversed(packs))]
        suffix_min_arrivals = np.minimum.accumulate(arrivals)[::-1]
        chunk_ids = np.cumsum([pack.rows for pack in packs]) // _ROWS_PER_STRETCH
        samples, sites = np.empty(0, _SAMPLE_DTYPE), np.empty(0, object)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(packs)]
        ):
            loaded = _read_spilled_packs(packs[start:stop], spill_file)
            samples, sites = map(np.concatenate, zip((samples, sites), loaded))
            order = np.argsort(samples["seq"], kind="stable")
            samples, sites = samples[order], sites[order]
            max_seq = packs[stop].first_seq if stop < len(packs) else LONG_MAX
            split_idx = np.searchsorted(samples["seq"], max_seq, "right")
            next_arrival = samples["arrival_ts"][split_idx:].min(
                initial=suffix_min_arrivals[stop]
            )
            yield SeriesChunk(samples[:split_idx], sites[:split_idx], int(next_arrival))
            samples, sites = samples[split_idx:], sites[split_idx:]


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, then restore the session config.

    ``partitions`` sets the state partition count of a new checkpoint; an existing one keeps its own.
    Arrow batches sent to Python are capped at a few megabytes unless the session sets its own limit.
    """
    sizing_conf = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    sizing_conf[_BATCH_SETTING] = spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES))
    with ExitStack() as stack:
        for name, value in (STATE_STORE_CONFIG | sizing_conf).items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def last_completed_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the ID of a job's last committed micro-batch, or -1 if there is none."""
    commits = Folder(spark, f"{query_checkpoint_path(checkpoint)}/commits").names()
    return max((int(name) for name in commits if name.isdigit()), default=-1)


def read_state(
    spark: SparkSession, checkpoint: str, batch: int, **options: object
) -> DataFrame:
    """Read the ``key`` and ``value`` rows of a job's state as of the end of ``batch``.

    The job may be running. Spark retains a state version for ``spark.sql.streaming.minBatchesToRetain``
    more batches (100 by default), so materialize the result if it is needed for longer.
    """
    reader = spark.read.format("statestore").options(batchId=batch, **options)
    return reader.load(query_checkpoint_path(checkpoint))


def feed_time(spark: SparkSession, checkpoint: str, batch: int) -> int:
    """Return the latest arrival time seen by the end of ``batch``, i.e. the next batch's watermark."""
    commit = Folder(spark, f"{query_checkpoint_path(checkpoint)}/commits").read_text(
        str(batch)
    )
    return json.loads(commit.splitlines()[-1])["nextBatchWatermarkMs"]


def read_single_series(state_df: DataFrame, device_id: str, metric: str) -> DataFrame:
    """Return one series' row, if any, from an unshuffled `read_state` result with flattened key columns.

    The state source has no filter pushdown, so a plain filter would load every partition's store.
    State is hash-partitioned by key, so this runs only the task for the series' partition.
    """
    spark = state_df.sparkSession
    key = [lit(device_id), lit(metric)]
    series_rdd = state_df.filter(
        (col("device_id") == device_id) & (col("metric") == metric)
    ).rdd
    partition_id = (
        spark.range(1)
        .select(pmod(F.hash(*key), lit(series_rdd.getNumPartitions())))
        .first()[0]
    )
    return spark.createDataFrame(
        spark.sparkContext.runJob(series_rdd, list, [partition_id]), state_df.schema
    )


def _pack_batches(
    after_seq: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if after_seq is not None:
        batches = (
            batch.filter(pc.greater(batch["seq"], after_seq)) for batch in batches
        )
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += batch.num_rows
        if row_count >= _PACK_BATCH_ROWS:
            yield _pack_record_batch(pa.concat_batches(buffered_batches))
            buffered_batches, row_count = [], 0
    if row_count:
        yield _pack_record_batch(pa.concat_batches(buffered_batches))


def _pack_record_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    key_codes = np.stack(
        [
            rows[name].dictionary_encode().indices.to_numpy()
            for name in _PACK_KEY_COLUMNS
        ]
    )
    order = np.lexsort([rows["seq"].to_numpy(), *key_codes])
    pack_starts = np.flatnonzero(np.diff(key_codes[:, order], prepend=-1).any(axis=0))
    pack_starts = np.union1d(pack_starts, np.arange(0, rows.num_rows, _ROWS_PER_PACK))
    samples = np.empty(rows.num_rows, _SAMPLE_DTYPE)
    for name in _SAMPLE_DTYPE.names:
        samples[name] = rows[name].to_numpy()[order]
    offsets = (np.append(pack_starts, rows.num_rows) * _SAMPLE_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(samples.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(pack_starts), buffers)
    return (
        rows.select(_PACK_KEY_COLUMNS)
        .take(order[pack_starts])
        .append_column("samples", packed)
    )


def _spill_pack(row: Row, spill_file: IO[bytes]) -> _SpilledPack:
    samples = np.frombuffer(row.samples, _SAMPLE_DTYPE)
    offset = spill_file.tell()
    spill_file.write(row.samples)
    first_seq = int(samples["seq"][0])
    first_arrival = int(samples["arrival_ts"].min())
    return _SpilledPack(first_seq, offset, len(samples), first_arrival, row.site)


def _read_spilled_packs(
    packs: list[_SpilledPack], spill_file: IO[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    buffer = bytearray()
    for pack in packs:
        spill_file.seek(pack.offset)
        buffer += spill_file.read(pack.rows * _SAMPLE_DTYPE.itemsize)
    sites = np.array([pack.site for pack in packs], object)
    return np.frombuffer(buffer, _SAMPLE_DTYPE), np.repeat(
        sites, [pack.rows for pack in packs]
    )
