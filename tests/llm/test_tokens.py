"""Tests for byte-level BPE, tokenization into pieces, and sequence packing."""

from __future__ import annotations

import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm import byte_bpe, packing, queries
from millwatch.llm.bin_evolution import Island, bin_count_lower_bound
from millwatch.llm.packing import PackingSettings, assemble_sequences, pack_pieces
from millwatch.llm.tokenizing import ID_TYPE, tokenize_into_pieces, tokenizer_file
from tests.brute_force import group_by
from tests.checking import assert_same_rows, to_tuples
from tests.frames import make_df
from tests.llm.corpora import make_documents, make_edge_case_documents, edge_case_rows

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encode_whole(ranks):
    entries = map(bytes.split, Path(ranks).read_bytes().splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in entries}
    pattern = byte_bpe.SPLIT_PATTERN
    encoder = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=merges, special_tokens={}
    )
    return lambda text: as_bytes(encoder.encode_ordinary(text or ""))


def pieces_by_brute_force(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_ids), as_bytes(piece_ids)


def check_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    placements = sorted(to_tuples(packed.select("sequence_id", "offset", "length")))
    sequences = group_by(placements, lambda placement: placement[0]).values()
    for sequence in sequences:
        ends = np.cumsum([length for *_, length in sequence]).tolist()
        assert [offset for _, offset, _ in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


@settings(max_examples=1_000, deadline=None)
@given(
    st.text("  \n\t''lsre1é!", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 14),
)
def test_merged_chunk_pretokens_match_unchunked_split(text, size, overlap):
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    chunks = (
        (pos, split(text[pos : pos + size + overlap]))
        for pos in range(0, len(text), size)
    )
    assert sum(byte_bpe.merge_chunk_pretokens(chunks, split), []) == split(text)


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 23, "overlap_chars": 9}])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, encode_whole, chunking
):
    long_runs = [(20, "a" * 20_000 + " b"), (21, "x" + " " * 20_000 + "y")]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, long_runs), allowMissingColumns=True
    )
    assert_same_rows(
        byte_bpe.decode(byte_bpe.encode(docs, ranks, **chunking), ranks),
        [
            (n, encode_whole(text), (text or "").encode())
            for n, text in edge_case_rows() + long_runs
        ],
    )


def test_encoding_matches_tiktoken_for_all_assigned_code_points(ranks, encode_whole):
    encoder = byte_bpe._Encoder(Path(ranks).read_bytes(), byte_bpe.SPLIT_PATTERN)
    assigned = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    text = "".join(f"{character}'s " for character in assigned)
    ids = encoder.ids_of(encoder.split(text))
    expected = encode_whole(text)
    assert zlib.crc32(ids) == zlib.crc32(expected)


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 7, "overlap_chars": 5}])
def test_recent_unicode_letters_and_digits_match_tiktoken(
    spark, ranks, encode_whole, chunking
):
    text = "a\u088f's \U00011de0'll 1\U00011de0. \U000323b0\uffff've \U0001f642's " * 3
    encoded = byte_bpe.encode(make_documents(spark, [(1, text)]), ranks, **chunking)
    assert_same_rows(
        byte_bpe.decode(encoded, ranks), [(1, encode_whole(text), text.encode())]
    )


def test_token_digests_match_reference_on_sample_corpus(spark, data_root, encode_whole):
    data_dir, expected = data_root / "sf0.01", []
    for doc_id, text, *_ in to_tuples(queries.table(spark, data_dir, "documents")):
        ids = encode_whole(text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


def test_empty_table_yields_no_tokens_or_sequences(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, []), ranks), ranks
        ).collect()
        == []
    )
    assert queries.packing_plan(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    pieces = tokenize_into_pieces(
        make_edge_case_documents(spark), tokenizer_file(name), max_tokens=64, end_id=1
    )
    assert_same_rows(
        pieces, pieces_by_brute_force(edge_case_rows(), tokenizer_file(name), 64)
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, data_root):
    data_dir = data_root / "sf0.01"
    packed = queries.packed_documents(spark, data_dir).cache()
    rows = to_tuples(
        queries.table(spark, data_dir, "documents").select("doc_id", "text")
    )
    pieces = list(
        pieces_by_brute_force(rows, tokenizer_file("word_bpe_49k.json"), 4_096)
    )
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        check_and_count_sequences(packed, 4_096)
        <= sum(piece[3] for piece in pieces) / 4_096 + 2
    )


def test_assembled_sequences_preserve_piece_order_across_shards(spark):
    rows = [
        (None if n % 3 else n, 0, n % 5, as_bytes([n] * (n % 5)), "extra")
        for n in range(40)
    ]
    pieces = make_df(spark, rows * 2, f"{PIECES_SCHEMA}, ids BINARY, offset STRING")
    packed = pack_pieces(pieces, 8, PackingSettings(shard_pieces=16, epochs=1)).cache()
    assert_same_rows(
        packed.select("doc_id", "ids"), [(row[0], row[3]) for row in rows * 2]
    )
    assert check_and_count_sequences(packed, 8) <= 160 / 8 + 5
    ids_by_sequence = dict(
        to_tuples(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    for row in packed.collect():
        assert ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_evolution_beats_best_fit_decreasing_on_any_partitioning(spark):
    rng = np.random.default_rng(1)
    large = rng.integers(380, 490, 60)
    small = rng.integers(250, 260, 60)
    lengths = np.concatenate([large, small, 1_000 - large - small])
    greedy_bins = Island(lengths, 1_000, [0]).founders(1)[0].max() + 1
    pieces = make_df(
        spark,
        [(n, 0, length) for n, length in enumerate(lengths.tolist())],
        PIECES_SCHEMA,
    )
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 1_000).cache() for n in (1, 5)
    )
    assert (
        bin_count_lower_bound(lengths, 1_000)
        == 60
        <= check_and_count_sequences(single_partition, 1_000)
        < greedy_bins
    )
    assert_same_rows(single_partition, to_tuples(multi_partition))


def test_elite_packing_migrates_one_island_per_epoch(spark):
    islands = [
        (0, n, [6, 4, 7, 3], [0, 1, 2, 3] if n else [0, 0, 1, 1]) for n in range(4)
    ]
    schema = "shard BIGINT, island INT, lengths ARRAY<INT>, bins ARRAY<INT>"
    packings = spark.createDataFrame(islands, schema)
    for epoch in range(2):
        packings = packing._run_epoch(packings, epoch, 10, PackingSettings(children=0))
        assert {row.island for row in packings.filter("n_bins = 2").collect()} == {
            *range(epoch + 2)
        }


@given(st.lists(st.integers(0, 10), min_size=1, max_size=30))
def test_crossover_assigns_each_item_once_within_bin_capacity(lengths):
    island = Island(np.array(lengths), 10, [1])
    child = island.cross(np.arange(len(lengths)), island.founders(1)[0])
    assert (
        set(child) == set(range(child.max() + 1))
        and np.bincount(child, lengths).max() <= 10
    )
    assert island.founders(1)[0].max() + 1 >= bin_count_lower_bound(
        np.array(lengths), 10
    )


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 0 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA), 8
        )
