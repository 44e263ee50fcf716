"""Tokenize documents and split them into pieces that fit a training sequence.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, matching the
token file layout. Vocabulary files are read on the submitting machine and broadcast to workers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millwatch.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_text_batches,
    split_words,
)
from millwatch.llm.frames import text_or_empty, get_column_type

ID_TYPE = np.dtype("<u4")

_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 32 << 20
_REMEMBERED_CHUNKS = 100
_BATCH_BYTES = 4 << 20
_TEXTS_PER_CALL = 4096
# A tokenizer is assumed to ignore whitespace if it encodes this the same whole and word by word.
_SPACING_PROBE = " of the  New York\n\nit's\t1 000 .\r\n-\x0b-\x0c "


def tokenizer_file(name: str) -> str:
    """Return a file's path in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return ``doc_id, piece, start, length, ids``.

    ``tokenizer_path`` is a JSON file for the tokenizers library. Only documents longer than
    ``max_tokens`` are split, into full-length pieces and a remainder. A null or empty text yields
    just ``end_id``. Rows with a null ``doc_id`` and duplicate rows are processed like any other
    row, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerCache(docs.sparkSession, _Encoder, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], _BATCH_BYTES):
                ids, offsets = encoder.get().encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], ids, sizes, max_tokens
                )
                row_offset += len(texts)

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-sizes // max_tokens))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_tokens, max_tokens)
    byte_offsets = sizes_to_offsets(lengths * ID_TYPE.itemsize)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._ids_of(pa.array(texts)).flatten()
            for texts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._ignores_spacing = full_text_ids == per_word_ids
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._ignores_spacing:
            vocabulary, word_indices, text_offsets = split_words(texts)
            id_lists = self._ids_of_words(vocabulary).take(word_indices)
        else:
            id_lists = self._ids_of(texts)
            text_offsets = np.arange(len(texts) + 1)
        return (
            id_lists.flatten().to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().to_numpy())[text_offsets],
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "ids": self._ids_of(words.take(miss_indices)),
            }
        )
        ids = [
            *self._known["ids"].filter(match_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        if self._known.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > _REMEMBERED_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], _IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch_texts = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], _IDS_TYPE))
        return pa.concat_arrays(ids)
