"""Run vectorized text functions inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Tokenizing and sorting a text batch uses a few dozen times its size in memory.
_RUN_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held outside the executor heap. Operators do not modify the
    session config, so memory-constrained applications should call this once.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_text_batches(
    texts: pa.Array, target_bytes: int = _RUN_BYTES
) -> Iterator[pa.Array]:
    """Yield ``texts`` in consecutive batches of about ``target_bytes``.

    Individual texts are never split, and nulls become empty strings.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total = int(end_offsets.max(initial=0)) + 1
    boundaries = (
        np.flatnonzero(np.diff(end_offsets * round(total / target_bytes) // total)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop].fill_null("")
        # Workers are reused, so their allocators would otherwise retain peak memory across jobs.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch from `iter_text_batches`."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch) for texts in batches for batch in iter_text_batches(texts))

    return process_batches


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class WorkerCache:
    """Cache for ``factory(*data)``, built once per Python worker and reused across tasks.

    ``data`` is broadcast, so it must consist of plain values of bounded size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
