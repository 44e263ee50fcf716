"""Tests for the Merkle manifest. All rows and tampering scenarios are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, col, lit, replace, sha2, struct

from millwatch.llm import frames, queries
from millwatch.llm.manifest import (
    Manifest,
    ManifestLayout,
    verify_copy,
    compute_root_from_proof,
    find_missing_entries,
    proof_siblings,
)
from tests.checking import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents, edge_case_rows, with_clashing_columns


def make_source_rows(*sizes):
    ids = iter(range(10**6, 0, -7))
    return [
        (next(ids), "t", "en", f"s{n}", 1)
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]


@pytest.mark.parametrize(
    ("sizes", "arity", "block_leaves"),
    [
        ((1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82, 2_500), 3, 9),
        ((5,), 2, 1_024),
        ((1,), 3, 3),
    ],
)
def test_proofs_match_brute_force_for_any_block_size(spark, sizes, arity, block_leaves):
    rows = make_source_rows(*sizes)
    layout = ManifestLayout(arity=arity, block_leaves=block_leaves)
    expected = brute_force.manifest_audit(rows, lambda doc_id, text: text, arity)
    manifest = Manifest(make_documents(spark, rows), layout)
    proof = col("proof")
    proof_cols = compute_root_from_proof(col("leaf"), proof), sha2(
        proof_siblings(proof), 256
    )
    entries = manifest.entries().select("doc_id", "leaf", "subroot", *proof_cols)
    assert_same_rows(entries, [row[:5] for row in expected])
    assert manifest.root() == expected[0][3]
    subroots = manifest.subroots().collect()
    assert sorted(row.n_rows for row in subroots) == list(sizes)
    assert {row.subroot for row in subroots} == {row[2] for row in expected}


def test_edge_case_rows_verify_unless_text_is_modified(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    sources = [None, "", "￮", "🙂"]
    rows = [
        (*row, None, sources[n % 4], n or None)
        for n, row in enumerate(edge_case_rows())
    ] * 2
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "presented_leaf", lit(1)
    )
    expected = brute_force.manifest_audit(
        rows, lambda _, text: text and text.replace("\n", "")
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.manifest_audit(docs, replace("text", lit("\n"))), expected)


def test_verify_copy_checks_stored_entries_trusting_only_the_root(spark, tmp_path):
    common_rows = [
        (1, "same"),
        (None, None),
        (2, "twice"),
        (2, "twice"),
        (3, "once"),
        (4, "halved"),
    ]
    manifest = Manifest(
        make_documents(spark, [*common_rows, (4, "halved"), (5, ""), (6, "gone")])
    )
    manifest.entries().write.parquet(f"{tmp_path}/entries")
    entries = spark.read.parquet(f"{tmp_path}/entries")
    copy_df = make_documents(
        spark, [*common_rows, (3, "once"), (5, None), (7, "smuggled")]
    )
    # Tamper with the manifest as well: duplicate one entry and forge another.
    duplicate_entry = entries.filter("doc_id = 3")
    injected_leaf = (
        copy_df.filter("doc_id = 7").select(ManifestLayout().leaf()).first()[0]
    )
    forged_entry = duplicate_entry.withColumns(
        {"doc_id": lit(7), "leaf": lit(injected_leaf)}
    )
    tampered_entries = entries.union(duplicate_entry).union(forged_entry)
    copy_df = with_clashing_columns(copy_df).withColumns(
        {"leaf": lit(0), "key": lit(0)}
    )
    assert_same_rows(
        verify_copy(copy_df, tampered_entries, manifest.root()),
        [
            (None, 1, 0, 0, "verified"),
            (1, 1, 0, 0, "verified"),
            (2, 2, 0, 0, "verified"),
            (3, 1, 0, 1, "unlisted"),
            (4, 1, 1, 0, "missing"),
            (5, 0, 1, 1, "altered"),
            (6, 0, 1, 0, "missing"),
            (7, 0, 0, 1, "unlisted"),
        ],
    )
    assert verify_copy(copy_df.limit(0), entries.limit(0), None).collect() == []


def test_detects_gaps_left_by_deleted_entries(spark):
    rows = make_source_rows(1, 4, 1, 28, 10)
    manifest = Manifest(make_documents(spark, rows))
    rng = random.Random(4)
    entries = manifest.entries().checkpoint()
    root = manifest.root()
    ids = [row[0] for row in sorted(rows, key=lambda row: (row[3], row[0]))]
    for deleted in ([], ids[:1], ids[-1:], ids[1:6], rng.sample(ids, 20), ids):
        is_deleted = col("doc_id").isin(deleted)
        forged = entries.filter(is_deleted).withColumn("leaf", sha2("leaf", 256))
        remaining = entries.union(entries).filter(~is_deleted).union(forged)
        expected = [
            (prev,)
            for prev, curr in zip([None, *ids], ids)
            if curr in deleted and prev not in deleted
        ]
        assert_same_rows(
            find_missing_entries(remaining, root).select("after"), expected
        )
    assert find_missing_entries(entries.limit(0), None).collect() == []


def test_rejects_proof_forged_from_digest_embedded_in_text(spark):
    layout = ManifestLayout(fields=("text",))
    injected = make_documents(spark, [(2, "smuggled")])
    leaf = injected.select(layout.leaf()).first()[0]
    padding = "0" * 60
    manifest = Manifest(make_documents(spark, [(1, padding + leaf)]), layout)
    step = struct(lit(f"124:{padding}").alias("before"), lit("").alias("after"))
    forged = injected.select(
        "doc_id", lit(leaf).alias("leaf"), array(step).alias("proof")
    )
    assert (
        forged.select(compute_root_from_proof(col("leaf"), col("proof"))).first()[0]
        == manifest.root()
    )
    result = verify_copy(injected, forged, manifest.root(), layout)
    assert_same_rows(result, [(2, 0, 0, 1, "unlisted")])


def test_empty_table_has_no_root_or_entries(spark):
    manifest = Manifest(make_documents(spark, []))
    assert manifest.root() is None and manifest.entries().collect() == []
