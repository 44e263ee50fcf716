"""Merkle manifests: a root digest that commits to a dataset, and an inclusion proof for each row.

The rows of each group, such as a source, form a hash tree, and the groups' subroots form a
top-level tree. Given a trusted root, a row can be verified from its proof alone, and comparing the
subroots of two versions shows which groups changed. `millwatch.llm.time_forward` builds the trees.

Texts are hashed map-side and never shuffled. Leaves are numbered by a distributed sort, so group
sizes may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    forall,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from millwatch.llm.frames import prepare_join_side, with_global_position
from millwatch.llm.time_forward import DIGEST_CHARS, HashForest
from millwatch.workspace import as_work_table


@dataclass(frozen=True)
class ManifestLayout:
    """The columns a manifest commits to, and the shape of its trees.

    A leaf is the digest of a row's ``fields``. Within each ``group``, leaves are sorted by
    ``order``. ``arity`` is the branching factor. A task holds the nodes above at most
    ``block_leaves`` leaves at a time; this limit does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    order: str = "doc_id"
    arity: int = 3
    block_leaves: int = 1_024

    def __post_init__(self) -> None:
        if not 2 <= self.arity <= self.block_leaves:
            raise ValueError("arity must be from 2 to block_leaves")

    def leaf(self, **overrides: Column) -> Column:
        """Return a row's digest, using ``overrides`` in place of the fields they name.

        Each field is encoded as its byte length, a colon and its text, or as a hyphen if null.
        """
        texts = (overrides.get(name, col(name)).cast("string") for name in self.fields)
        encoded = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


class Manifest:
    """Merkle trees over ``docs``, with the ``keep`` columns included alongside the proofs.

    Groups are sorted bytewise. Nulls sort first, both as a group and within one, and a null field
    differs from an empty one. Ties are broken by digest, and each duplicate row gets its own leaf.
    Texts are never truncated, and other columns are ignored. An empty table has no root and no
    entries.
    """

    def __init__(
        self,
        docs: DataFrame,
        layout: ManifestLayout = ManifestLayout(),
        keep: Sequence[str] = ("doc_id",),
    ) -> None:
        levels = max(int(math.log(layout.block_leaves, layout.arity)), 1)
        hashed = docs.select(layout.group, layout.order, layout.leaf(), struct(*keep))
        hashed = as_work_table(hashed.toDF("group", "order", "digest", "kept"))
        ranked = with_global_position(hashed, "group", "order", "digest")
        # Use the position of a group's first leaf as its tree id.
        groups = ranked.groupBy(col("group").alias("name"))
        groups = groups.agg(F.min("position").alias("tree"), count("*").alias("width"))
        name_size = zeroifnull(octet_length(col("name").cast("string"))) / 8
        self._groups = prepare_join_side(groups, values_per_row=3 + name_size)
        leaves = ranked.join(
            self._groups, col("group").eqNullSafe(col("name"))
        ).selectExpr(
            "tree",
            "position - tree AS index",
            "width",
            "digest",
            "struct(kept, digest) AS row",
        )
        self._forest = HashForest.grow(leaves, layout.arity, levels)

        subroots = with_global_position(self._forest.roots(), "tree").selectExpr(
            "0L AS tree",
            "position AS index",
            f"{self._groups.count()}L AS width",
            "digest",
            "struct(tree) AS row",
        )
        self._crown = HashForest.grow(subroots, layout.arity, levels)

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        root_row = self._crown.roots().first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``n_rows`` and ``subroot``."""
        roots = self._forest.roots().join(self._groups, "tree")
        return roots.selectExpr("name AS group", "width AS n_rows", "digest AS subroot")

    def entries(self) -> DataFrame:
        """Return each row's ``keep`` columns plus ``leaf, subroot, proof``.

        These overwrite columns of the same name. A proof runs from leaf to subroot to root.
        """
        proofs = self._forest.proofs(
            beyond=self._crown.proofs().select("row.tree", "proof")
        )
        entry = (
            col("row.kept")
            .withField("leaf", col("row.digest"))
            .withField("subroot", col("root"))
            .withField("proof", col("proof"))
        )
        return proofs.select(entry.alias("entry")).select("entry.*")


def verify_copy(
    docs: DataFrame,
    entries: DataFrame,
    root: str | None,
    layout: ManifestLayout = ManifestLayout(),
) -> DataFrame:
    """Verify a copy of a dataset against stored `Manifest.entries`, trusting only ``root``.

    Returns one row per value of the layout's ``order`` column on either side, including null. The
    entries must contain that column. Each row has the counts ``n_verified``, ``n_missing`` (absent
    from the copy) and ``n_unlisted`` (absent from the manifest). Its ``status`` is 'verified',
    'missing' or 'unlisted', or 'altered' if it has both missing and unlisted rows.

    Entries whose proof does not match the root are ignored and the rest are deduplicated, so each
    duplicate row needs its own proof. Other columns are ignored, and two empty inputs give an empty
    result. Use `find_missing_entries` to detect rows that were deleted along with their entries.
    Only digests are shuffled, and only in aggregations, so ids may be arbitrarily skewed.
    """
    key = col(layout.order).alias("key")
    path = transform("proof", _sibling_index)
    expected = (
        _filter_verified_entries(entries, root).select(key, "leaf", path).distinct()
    )
    expected = expected.select("key", "leaf", lit(True))
    combined = expected.union(docs.select(key, layout.leaf(), lit(False))).toDF(
        "key", "leaf", "listed"
    )
    per_leaf = combined.groupBy("key", "leaf").agg(
        expr("count_if(listed) AS listed"), expr("count_if(NOT listed) AS present")
    )
    per_key = per_leaf.groupBy("key").agg(
        expr("sum(least(listed, present)) AS n_verified"),
        expr("sum(greatest(listed - present, 0)) AS n_missing"),
        expr("sum(greatest(present - listed, 0)) AS n_unlisted"),
    )
    has_missing = col("n_missing") > 0
    has_unlisted = col("n_unlisted") > 0
    status = (
        when(has_missing & has_unlisted, "altered")
        .when(has_missing, "missing")
        .when(has_unlisted, "unlisted")
    )
    result = per_key.withColumn("status", status.otherwise("verified"))
    return result.withColumnRenamed("key", layout.order)


def find_missing_entries(
    entries: DataFrame, root: str | None, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return one row per run of consecutive leaves under ``root`` that is missing from ``entries``.

    A copy is complete if the result is empty and `verify_copy` verifies every row. ``after`` is the
    ``order`` value of the entry before the gap, and ``after_leaf`` is its digest; both are null for
    a gap at the start. Forged and duplicate entries are ignored. Without a root there are no gaps.

    A proof determines the position of its leaf and of the next leaf. Matching these positions takes
    one aggregation over two small rows per entry, without rebuilding any tree.
    """
    proof = col("proof")
    path = transform("proof", _sibling_index)

    def get_subtree_path(has_sibling: Column, offset: int) -> Column:
        """Identify a subtree's first leaf by the path up from the lowest ``has_sibling`` level."""
        level = array_position(has_sibling, True).cast("int")
        parent_path = F.slice(path, level + 1, size(proof))
        return when(
            level > 0, array_prepend(parent_path, element_at(path, level) + offset)
        )

    first_path = array().cast("ARRAY<INT>")
    current_path = coalesce(
        get_subtree_path(transform(proof, lambda step: step["before"] != ""), 0),
        first_path,
    )
    next_path = get_subtree_path(transform(proof, lambda step: step["after"] != ""), 1)
    positions = _filter_verified_entries(entries, root).select(
        posexplode(array(current_path, next_path)).alias("is_next", "place"),
        struct(col(layout.order).alias("after"), col("leaf").alias("after_leaf")).alias(
            "by"
        ),
    )
    sentinel = entries.sparkSession.range(int(root is not None))
    sentinel = sentinel.select(lit(1).alias("is_next"), first_path.alias("place"))
    positions = positions.filter("place IS NOT NULL").unionByName(
        sentinel, allowMissingColumns=True
    )
    per_position = positions.groupBy("place").agg(
        F.min("is_next").alias("is_gap"), F.min("by").alias("by")
    )
    return per_position.filter("is_gap = 1").select("by.*")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest only if both are valid."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat(step["before"], digest, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step.before, step.after)), ""
    )


def _filter_verified_entries(entries: DataFrame, root: str | None) -> DataFrame:
    leaf, proof = col("leaf"), col("proof")
    is_well_formed = (length(leaf) == DIGEST_CHARS) & forall(proof, _has_only_digests)
    return entries.filter(
        is_well_formed & (compute_root_from_proof(leaf, proof) == root)
    )


def _sibling_index(step: Column) -> Column:
    return (length(step["before"]) / DIGEST_CHARS).cast("int")


def _has_only_digests(step: Column) -> Column:
    """Check that a proof step contains only hexadecimal digests.

    Encoded fields are never all hexadecimal, so a row containing a digest can't pass as its parent.
    """
    is_hexadecimal = ~concat(step["before"], step["after"]).rlike("[^0-9a-f]")
    return is_hexadecimal & (length(step["before"]) % DIGEST_CHARS == 0)
