"""Tests for exact deduplication, near deduplication and cross-site boilerplate removal."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, length, lit

from millwatch.llm import near_dedup
from millwatch.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from millwatch.llm.line_dedup import remove_lines, find_boilerplate_lines
from millwatch.llm.minhash import CirculantMinHash, shingle_sets
from millwatch.llm.near_dedup import NearDedupSettings, group_near_duplicates
from tests.checking import assert_same_rows, to_tuples
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    edge_case_rows,
    generate_prose,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def classes_by_brute_force(texts):
    doc_shingles, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if doc_shingles[a] and 100 * len(doc_shingles[a] & doc_shingles[b]) >= 80 * len(
            doc_shingles[a] | doc_shingles[b]
        ):
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(doc_shingles[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def test_exact_dedup_resolves_hash_collisions_by_content(spark):
    docs = make_documents(
        spark, [(5, "ab"), (2, "cd"), (3, "ab"), (7, "xyz"), (8, "xyz"), (9, "q")]
    )
    groups = group_exact_duplicates(docs.select("doc_id", "text"), hash_of=length)
    assert_same_rows(
        groups.drop("kept"),
        [(5, 3, 2), (2, 2, 1), (3, 3, 2), (7, 7, 2), (8, 7, 2), (9, 9, 1)],
    )
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs, length).collect()
    ) == [2, 3, 7, 9]


def test_exact_dedup_handles_edge_case_rows(spark):
    groups = group_exact_duplicates(make_edge_case_documents(spark))
    assert groups.count() == len(edge_case_rows())
    duplicates = groups.filter("group_size > 1 OR NOT kept")
    assert_same_rows(
        duplicates.select("doc_id", "keep_id", "group_size", "kept"),
        [(0, 0, 3, True), (1, 0, 3, False), (None, 0, 3, False)]
        + [(11, 11, 3, True), (11, 11, 3, True), (None, 11, 3, False)],
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    hasher = CirculantMinHash(bands=40, band_rows=5, seed=1)
    rng = np.random.default_rng(1)
    for n_shared in (100, 300, 400):
        agreements = []
        for _ in range(50):
            hashes = rng.integers(0, 2**64, 500, np.uint64)
            n_exclusive = (500 - n_shared) // 2
            agreements.append(
                hasher.signature(hashes[n_exclusive:])
                == hasher.signature(hashes[:-n_exclusive])
            )
        assert np.mean(agreements) == pytest.approx(n_shared / 500, abs=0.02)


def test_shingles_depend_on_order_and_not_on_spacing_or_ascii_case():
    texts = ["A b\tc", " a  B\nc ", "c b a", "É", "é", ""]
    doc_shingles = [hashes.tolist() for hashes in shingle_sets(pa.array(texts), 5)]
    assert (
        doc_shingles[0] == doc_shingles[1] != doc_shingles[2]
        and doc_shingles[3] != doc_shingles[4]
        and doc_shingles[5] == []
    )


def test_near_dedup_threshold_is_inclusive_and_clusters_are_transitive(spark):
    words = [f"w{n}" for n in range(129)]
    texts = [" ".join(words[: size + 4]) for size in (125, 100, 80, 63)]
    result = group_near_duplicates(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        result.drop("kept"), [(0, 125, 0), (1, 100, 0), (2, 80, 0), (3, 63, 3)]
    )


@pytest.mark.parametrize("block_documents", [1024, 4])
def test_near_dedup_matches_brute_force_regardless_of_block_size(
    spark, block_documents
):
    rng = random.Random(4)
    texts = [generate_prose(seed, 150) for seed in range(3)]
    for seed in range(150):
        texts.append(
            apply_random_edits(
                rng.choice(texts[: seed // 4 + 3]), rng.randint(0, 4), seed
            )
        )
    texts += [
        generate_prose(99, 60) + generate_prose(seed, rng.randint(3, 25))
        for seed in range(40)
    ]
    rng.shuffle(texts)
    settings = NearDedupSettings(block_documents=block_documents)
    result = group_near_duplicates(make_documents(spark, enumerate(texts)), settings)
    assert_same_rows(result, classes_by_brute_force(texts))


def test_near_dedup_scales_linearly_with_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    # The lowest IDs become group leaders but fall just below the similarity threshold for every pair.
    words = generate_prose(1, 200).split()
    texts = [
        " ".join([*words[:174], *(f"own{n}-{i}" for i in range(26))]) for n in range(20)
    ]
    texts += [
        apply_random_edits(generate_prose(1, 200), 1, seed) for seed in range(1_500)
    ]
    texts += [
        generate_prose(2, 80) + generate_prose(seed, 30) for seed in range(3, 1_503)
    ]
    tile_sizes = []
    original_verified_edges = near_dedup._verified_edges

    def record_tile_sizes(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("leader", "tile").count().collect()
        )
        return original_verified_edges(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verified_edges", record_tile_sizes)
    settings = NearDedupSettings(block_documents=16)
    result = group_near_duplicates(make_documents(spark, enumerate(texts)), settings)
    assert result.filter("kept").count() == 20 + 1 + 1_500
    assert max(tile_sizes) < 4 * 16 and sum(tile_sizes) < 3 * len(texts)


def test_near_dedup_handles_edge_case_rows(spark):
    near_duplicate = (
        make_edge_case_documents(spark)
        .filter("doc_id = 10")
        .withColumn("doc_id", lit(-1))
    )
    docs = make_edge_case_documents(spark).union(
        near_duplicate.withColumn("text", expr("text || ' more'"))
    )
    expected = [
        (doc_id, len(shingles(text)), -1 if doc_id == 10 else doc_id, doc_id != 10)
        for doc_id, text in [
            *edge_case_rows(),
            (-1, dict(edge_case_rows())[10] + " more"),
        ]
    ]
    assert_same_rows(group_near_duplicates(docs), expected)


def test_rows_with_same_id_merge_their_clusters(spark):
    rows = [
        (1, generate_prose(1)),
        (2, generate_prose(1)),
        *[(2, generate_prose(2))] * 3_000,
        (3, generate_prose(2) + " more"),
    ]
    result = group_near_duplicates(make_documents(spark, rows))
    assert to_tuples(result.groupBy("component_id").count()) == [(1, len(rows))]


def test_boilerplate_detection_counts_sites_not_occurrences(spark):
    rows = [(n, f"own\nown\n wide \ntext {n}", None, "big") for n in range(50)]
    rows += [(None, "wide"), (None, "wide"), (7, "a\n\nwide\r\nb", None, "")]
    docs = make_documents(spark, rows)
    cleaned = remove_lines(docs, find_boilerplate_lines(docs, min_sites=3))
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_removed_lines"),
        [(n, f"own\nown\ntext {n}", 1) for n in range(50)]
        + [(None, "", 1), (None, "", 1), (7, "a\n\nb", 1)],
    )


def test_site_counts_near_threshold_are_exact_with_coarse_sketch(spark):
    site_counts = [5, *range(195, 205), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if site < n_sites),
            None,
            str(site),
        )
        for site in range(900)
    ]
    lines = find_boilerplate_lines(
        make_documents(spark, rows), min_sites=200, sketch_bits=7
    )
    *exact_counts, (estimate, is_exact) = sorted(
        to_tuples(lines.select("n_sites", "is_exact"))
    )
    assert exact_counts == [(n_sites, True) for n_sites in range(200, 205)]
    assert not is_exact and estimate == pytest.approx(900, rel=0.3)


def test_line_removal_preserves_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    cleaned = remove_lines(docs, find_boilerplate_lines(docs, min_sites=2))
    assert cleaned.columns == docs.columns
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_removed_lines", "cut"),
        [(doc_id, text or "", 0, "extra") for doc_id, text in edge_case_rows()],
    )


def test_exact_dedup_breaks_id_ties_using_remaining_columns(spark):
    rows = [(1, "same", "en", source) for source in "cab"]
    assert [
        row.source
        for row in drop_exact_duplicates(make_documents(spark, rows)).collect()
    ] == ["a"]
