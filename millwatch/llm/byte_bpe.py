"""Byte-level BPE encoding and decoding, with overlapping chunks for long texts.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start
inside a pre-token, but the pattern has no lookbehind, so its pre-tokens are correct from the first
boundary it shares with the previous chunk. Chunks are merged at that boundary and then encoded. A
short text is a single chunk and needs no shuffle.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
)

from millwatch.llm.batches import WorkerCache, sizes_to_offsets, make_text_udf
from millwatch.llm.frames import text_or_empty, get_column_type
from millwatch.llm.tokenizing import ID_TYPE

# Matches contractions, then words, numbers and punctuation with an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk's trailing pre-tokens may change once more text is appended.
_UNSTABLE_PRETOKENS = 2
_PRETOKEN_CACHE_SIZE = 1 << 17
# The last code point of the Basic Multilingual Plane (BMP), which Unicode will never assign.
_NONCHARACTER = "\uffff"


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Encode each row of ``docs`` as ``doc_id`` and token ``ids`` (four little-endian bytes each).

    ``ranks_path`` is a tiktoken rank file. ``pattern`` must match every character and must not use
    lookbehind. There are no special tokens. Null or empty text produces no tokens, and chunk sizes
    never affect the result. Null document IDs and duplicate rows are encoded like any other row,
    other columns are ignored, and empty input produces empty output.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunk_chars must be positive, and overlap_chars not negative")
    encoder_cache = WorkerCache(
        docs.sparkSession, _Encoder, Path(ranks_path).read_bytes(), pattern
    )

    def encode_batch(batch: pa.Array) -> pa.Array:
        encoder = encoder_cache.get()
        return pa.array(
            map(encoder.ids_of, map(encoder.split, batch.to_pylist())), pa.binary()
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = octet_length("text") > chunk_chars
    ids = make_text_udf(encode_batch, "BINARY")("text")
    chunks = _pretokenize_chunks(
        texts.filter(is_long), encoder_cache, chunk_chars, overlap_chars
    )
    return (
        texts.filter(~is_long)
        .select("doc_id", ids.alias("ids"))
        .union(_merge_and_encode_chunks(chunks, encoder_cache))
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column containing the concatenated token bytes for each row's ``ids``.

    Decoding works even if the tokens end mid-character; cast the bytes to get text. Null ``ids``
    produce no bytes, and an out-of-vocabulary ID fails the job. An existing ``decoded`` column is
    replaced.
    """
    vocabulary = WorkerCache(
        encoded.sparkSession, _tokens_by_id, Path(ranks_path).read_bytes()
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        flat_ids = np.frombuffer(b"".join(ids.to_pylist()), ID_TYPE)
        offsets = sizes_to_offsets(pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize)
        tokens = pa.ListArray.from_arrays(offsets, vocabulary.get().take(flat_ids))
        return pc.binary_join(tokens, b"")

    return encoded.withColumn("decoded", make_text_udf(decode_batch, "BINARY")("ids"))


def merge_chunk_pretokens(
    chunks: Iterator[tuple[int, list[str]]], split: Callable[[str], list[str]]
) -> Iterator[list[str]]:
    """Merge overlapping ``(start, pre-tokens)`` chunks and yield the text's pre-tokens in batches.

    If a pre-token spans an entire overlap, the chunks have no common boundary, so the text is split
    again from the last stable boundary.
    """
    start, pretokens = next(chunks)
    for next_start, next_pretokens in chunks:
        bounds = start + sizes_to_offsets(
            list(map(len, pretokens[:-_UNSTABLE_PRETOKENS]))
        )
        next_bounds = next_start + sizes_to_offsets(
            list(map(len, next_pretokens[:-_UNSTABLE_PRETOKENS]))
        )
        common_bounds, indices, next_indices = np.intersect1d(
            bounds, next_bounds, True, True
        )
        if len(common_bounds):
            yield pretokens[: indices[0]]
            start = common_bounds[0]
            pretokens = next_pretokens[next_indices[0] :]
        else:
            yield pretokens[:-_UNSTABLE_PRETOKENS]
            start = bounds[-1]
            tail = "".join(pretokens[-_UNSTABLE_PRETOKENS:])
            pretokens = split(
                tail + "".join(next_pretokens)[start + len(tail) - next_start :]
            )
    yield pretokens


def _pretokenize_chunks(
    texts: DataFrame, encoder_cache: WorkerCache, stride: int, overlap: int
) -> DataFrame:
    """Split ``texts`` into chunks, shuffle them across the cluster and add pre-token ``lengths``.

    Each text is keyed by its ID and digest, which are stable across task retries. Duplicate rows
    therefore collapse into one, with their count in ``copies``.
    """

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        chunks = (
            [
                text[start : start + stride + overlap]
                for start in range(0, len(text), stride)
            ]
            for text in batch.to_pylist()
        )
        return pa.array(chunks, pa.list_(pa.string()))

    def get_pretoken_lengths(batch: pa.Array) -> pa.Array:
        lengths = (
            list(map(len, encoder_cache.get().split(chunk)))
            for chunk in batch.to_pylist()
        )
        return pa.array(lengths, pa.list_(pa.int32()))

    chunks = texts.select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        make_text_udf(split_into_chunks, "ARRAY<STRING>")("text").alias("chunks"),
    ).select("doc_id", "digest", posexplode_outer("chunks").alias("number", "chunk"))
    distinct_chunks = chunks.groupBy(chunks.columns).agg(count("*").alias("copies"))
    return distinct_chunks.withColumns(
        {
            "start": col("number").cast("long") * stride,
            "lengths": make_text_udf(get_pretoken_lengths, "ARRAY<INT>")("chunk"),
        }
    )


def _merge_and_encode_chunks(
    chunks: DataFrame, encoder_cache: WorkerCache
) -> DataFrame:
    def unpack_chunk(row: dict) -> tuple[int, list[str]]:
        lengths = row["lengths"].values.to_numpy().tolist()
        return row["start"].as_py(), _split_by_lengths(row["chunk"].as_py(), lengths)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cache.get()
        rows = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for _, doc_rows in groupby(rows, lambda row: (row["doc_id"], row["digest"])):
            first_row = next(doc_rows)
            pretoken_batches = merge_chunk_pretokens(
                map(unpack_chunk, chain([first_row], doc_rows)), encoder.split
            )
            ids = b"".join(map(encoder.ids_of, pretoken_batches))
            yield pa.record_batch(
                {name: pa.repeat(first_row[name], 1) for name in ("doc_id", "copies")}
                | {"ids": [ids]}
            )

    sorted_chunks = chunks.repartition("doc_id", "digest")
    sorted_chunks = sorted_chunks.sortWithinPartitions("doc_id", "digest", "start")
    schema = f"doc_id {get_column_type(chunks, 'doc_id')}, copies BIGINT, ids BINARY"
    encoded = sorted_chunks.mapInArrow(encode_partition, schema)
    with_duplicates = encoded.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select("doc_id", "ids")


def _split_by_lengths(text: str, lengths: Iterable[int]) -> list[str]:
    return [
        text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
    ]


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    entries = map(bytes.split, filter(None, rank_file.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _tokens_by_id(rank_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(rank_file).items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary()
    )


def _find_chars_unknown_to_tiktoken() -> set[str]:
    """Return the characters assigned in the `regex` module's Unicode tables but not tiktoken's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"\p{Cn}+", "", all_chars)
    # With one token per byte, the token IDs are the UTF-8 bytes of the matched text.
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return set(bytes(probe.encode_ordinary(assigned_chars)).decode())


def _make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a ``pattern`` splitter that, like tiktoken, treats newer characters as unassigned."""
    find_matches = regex.compile(pattern).findall
    unknown_chars = _find_chars_unknown_to_tiktoken()
    # Outside the BMP, matching a single range is much faster than matching a list of characters.
    bmp_chars = "".join(char for char in unknown_chars if char < _NONCHARACTER)
    candidate_re = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def split(text: str) -> list[str]:
        if text.isascii() or unknown_chars.isdisjoint(candidate_re.findall(text)):
            return find_matches(text)
        masked = candidate_re.sub(
            lambda m: _NONCHARACTER if m[0] in unknown_chars else m[0], text
        )
        return _split_by_lengths(text, map(len, find_matches(masked)))

    return split


class _Encoder:
    """Splits text into pre-tokens and encodes them, using an LRU cache of their token IDs."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self.split = _make_splitter(pattern)
        pretoken_encoding = tiktoken.Encoding(
            "pieces",
            pat_str=r"(?s).+",
            mergeable_ranks=_parse_ranks(rank_file),
            special_tokens={},
        )

        @lru_cache(_PRETOKEN_CACHE_SIZE)
        def encode_pretoken(pretoken: str) -> bytes:
            ids = pretoken_encoding.encode_ordinary(pretoken)
            return struct.pack(f"<{len(ids)}I", *ids)

        self._merge = encode_pretoken

    def ids_of(self, pretokens: list[str]) -> bytes:
        return b"".join(map(self._merge, pretokens))
