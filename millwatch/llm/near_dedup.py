"""Near-duplicate clustering using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with the same shingle set are collapsed into one *node*.
2. Nodes that share a band key are candidates. Buckets with the same minimum node, their *leader*,
   form one *group*, so a shingle set is shuffled once per leader rather than once per band or pair.
3. Each task verifies one block of a group on the full sets and emits one edge per matched node.
4. A group with several blocks is *oversized*: many near duplicates, or texts that share a passage.
   Overlapping blocks connect most of it. Its nodes are then regrouped by their rarest shingles
   (prefix filtering), which loses no matches and prunes nodes that cannot have a new one. The
   remaining blocks are compared pairwise, unless both are already connected.

Step 4 is quadratic only for an oversized group whose pairs all fall just below the threshold, and
even then task sizes stay bounded and no pairs are materialized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwatch.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    offsets_to_parent_indices,
    make_text_udf,
)
from millwatch.llm.frames import prepare_join_side, text_or_empty, get_column_type
from millwatch.llm.minhash import CirculantMinHash, shingle_sets
from millwatch.primitives.components import connected_components
from millwatch.primitives.joins import join_aggregates
from millwatch.workspace import as_work_table

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    The number of bands, each of ``band_rows`` coordinates, is chosen for a false negative rate of
    ``miss_rate`` at the threshold; more similar pairs are missed far less often. A block holds
    about ``block_documents`` documents or ``block_shingles`` shingles, whichever comes first.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6
    block_documents: int = 1024
    block_shingles: int = 1_000_000
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "percent must be from 1 to 100, and miss_rate between 0 and 1"
            )
        if (
            min(
                self.shingle_words,
                self.band_rows,
                self.block_documents,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError("shingle, band and block sizes must be at least 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to achieve ``miss_rate``."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def group_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if
    that is its own id. Texts without words (including null and empty ones) and rows with a null id
    match nothing and are kept. Rows that share an id are one document, with the matches of all its
    texts. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    sketches = as_work_table(_compute_sketches(docs, settings))
    by_digest = sketches.filter(col("digest").isNotNull()).groupBy("digest")
    nodes = by_digest.agg(
        F.min("doc_id").alias("node"),
        F.min("size").alias("size"),
        first("bands").alias("bands"),
    )
    doc_nodes = join_aggregates(sketches, nodes.select("digest", "node"), ["digest"])
    edges = _build_edges(docs, nodes, settings).union(
        doc_nodes.select("doc_id", "node")
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    component_id = coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``docs`` without the ids that `group_near_duplicates` marks as duplicates."""
    duplicate_ids = (
        group_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = prepare_join_side(duplicate_ids)
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _compute_sketches(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Compute each row's shingle set ``size``, ``bands`` and ``digest`` (null if unmatchable)."""
    hasher = WorkerCache(
        docs.sparkSession,
        CirculantMinHash,
        settings.bands,
        settings.band_rows,
        settings.seed,
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, settings.shingle_words))
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            pa.array(map(hasher.get().band_keys, sets), pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])

    sketch_udf = make_text_udf(
        sketch_batch, "size BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    )
    sketches = docs.select("doc_id", sketch_udf(text_or_empty()).alias("sketch"))
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    return sketches.select("doc_id", "sketch.*").withColumn(
        "digest", when(is_matchable, col("digest"))
    )


def _build_edges(
    docs: DataFrame, nodes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build edges ``a, b`` with the same connected components as the full similarity graph."""
    buckets = nodes.select(
        explode("bands").alias("bucket"),
        "node",
        col("node").alias("component"),
        "size",
        col("size").alias("max_overlap"),
    )
    members = _group_members(buckets, settings)
    sets = _get_candidate_shingles(docs, members, settings)
    n_blocks = _block_count(count("*"), F.sum("size"), settings)
    groups = members.groupBy("leader").agg(n_blocks.alias("blocks"))
    members = join_aggregates(members, groups, ["leader"])

    # Assign each node in oversized groups to two blocks: one in its largest group and one chosen
    # by hash. This connects nearly all near duplicates, and `_build_block_edges` finds the rest.
    n_blocks = col("blocks")
    group = struct("blocks", "leader")
    target_groups = array(F.max(group), min_by(group, xxhash64("node", "leader")))
    oversized = (
        members.filter(n_blocks > 1).groupBy("node").agg(target_groups.alias("visits"))
    )
    assignments = oversized.union(
        members.filter(n_blocks == 1).select("node", array(group))
    )
    assignments = assignments.select(
        "node", posexplode("visits").alias("visit", "group")
    )
    tile = _assign_block(col("group.blocks"), "visit")
    tiles = assignments.select("group.leader", tile.alias("tile"), "node")
    edges = _verified_edges(tiles, sets, settings)
    if groups.filter(n_blocks > 1).isEmpty():
        return edges

    components = connected_components(edges)
    candidates = sets.join(oversized, "node", "semi").join(components, "node", "left")
    candidates = candidates.withColumn("component", coalesce("component", "node"))
    return _build_block_edges(candidates, sets, settings).union(components)


def _group_members(buckets: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Convert bucket entries into distinct ``leader, node, component, size`` rows.

    Entries that cannot yield a new edge are pruned: buckets whose nodes are all in one component,
    and nodes whose ``max_overlap`` is too small for the set sizes in their bucket.
    """
    percent = settings.percent
    max_match_size = expr(f"max_overlap * {100 + percent} DIV {percent} - size")
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("largest"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    candidates = join_aggregates(
        buckets, bucket_stats.filter("is_mixed"), ["bucket"]
    ).filter((max_match_size >= col("smallest")) & (col("size") <= col("largest")))
    return as_work_table(
        candidates.select("leader", "node", "component", "size").distinct()
    )


def _get_candidate_shingles(
    docs: DataFrame, members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the full ``shingles`` of each candidate ``node``."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            (hashes.view(np.int64) for hashes in sets), pa.list_(pa.int64())
        )

    texts = docs.select(col("doc_id").alias("node"), text_or_empty().alias("text"))
    candidates = texts.join(
        prepare_join_side(members.select("node").distinct()), "node", "semi"
    ).distinct()
    shingle_udf = make_text_udf(shingle_batch, "ARRAY<BIGINT>")
    return as_work_table(
        candidates.select("node", shingle_udf("text").alias("shingles"))
    )


def _build_block_edges(
    candidates: DataFrame, sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build edges covering every match between ``candidates`` in different components.

    A group's largest component is its *core*. A tile is a pair of blocks. Pairs of core blocks are
    skipped because they are already connected.
    """
    members = _group_members(
        _build_prefix_filter_buckets(candidates, settings), settings
    )
    component_sizes = members.groupBy("leader", "component")
    component_sizes = component_sizes.agg(
        count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    core = F.max(struct("nodes", "shingles", "component"))
    non_core_totals = (F.sum(metric) - core[metric] for metric in ("nodes", "shingles"))
    groups = component_sizes.groupBy("leader").agg(
        core["component"].alias("core"),
        _block_count(core["nodes"], core["shingles"], settings).alias("inner"),
        _block_count(*non_core_totals, settings).alias("outer"),
    )
    in_core = col("component") == col("core")
    n_outer = col("outer")
    n_inner = col("inner")
    block = when(in_core, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    n_blocks_to_compare = when(in_core, n_outer).otherwise(n_outer + n_inner)
    block_pairs = join_aggregates(
        members, groups.filter(n_outer > 0), ["leader"]
    ).select(
        "leader",
        "node",
        block.alias("block"),
        explode(sequence(lit(0), n_blocks_to_compare - 1)).alias("other"),
    )
    tiles = block_pairs.select(
        "leader", sort_array(array("block", "other")).alias("tile"), "node"
    )
    return _verified_edges(tiles, sets, settings)


def _build_prefix_filter_buckets(
    candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Apply prefix filtering: cross-component matches share their rarest common shingle's bucket.

    From that shingle on, each node must still have ``percent`` of its set remaining. Shingles that
    occur in only one component are ignored.
    """
    entries = candidates.select(
        "node", "component", size("shingles").cast("long").alias("size"), "shingles"
    ).select("node", "component", "size", explode("shingles").alias("bucket"))
    frequencies = entries.groupBy("bucket").agg(
        count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("is_shared"),
    )
    shared = join_aggregates(
        entries, frequencies.filter("is_shared").drop("is_shared"), ["bucket"]
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("holders"), "bucket"
    )
    ranked = shared.withColumn(
        "max_overlap", dense_rank().over(frequency_window).cast("long")
    )
    in_prefix = 100 * col("max_overlap") >= settings.percent * col("size")
    return as_work_table(ranked.filter(in_prefix).drop("holders"))


def _block_count(
    nodes: Column, shingles: Column, settings: NearDedupSettings
) -> Column:
    return ceil(
        greatest(nodes / settings.block_documents, shingles / settings.block_shingles)
    )


def _assign_block(n_blocks: Column, *salt: str) -> Column:
    return pmod(xxhash64("node", *salt), n_blocks)


def _verified_edges(
    tiles: DataFrame, sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Verify each tile by exact Jaccard and return edges ``a, b`` that span its components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        roots = _label_components(
            _build_adjacency_matrix(tile["shingles"].combine_chunks(), settings.percent)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": tile["node"].take(non_roots),
                "b": tile["node"].take(roots[non_roots]),
            }
        )

    node_type = get_column_type(sets, "node")
    by_tile = tiles.join(sets, "node").groupBy("leader", "tile")
    return by_tile.applyInArrow(verify_tile, f"a {node_type}, b {node_type}")


def _build_adjacency_matrix(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Flag the pairs of sets that match, using exact intersection sizes from an incidence matrix."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    doc_freqs = np.unique(shingles[order], return_counts=True)[1]
    rows = offsets_to_parent_indices(sizes_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(offsets) - 1, _SHINGLES_PER_PRODUCT):
        bounds = offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[rows[bounds[0] : bounds[-1]], offsets_to_parent_indices(bounds)] = 1
        overlaps += incidence @ incidence.T
    return (overlaps > 0) & (
        (100 + percent) * overlaps >= percent * np.add.outer(sizes, sizes)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
