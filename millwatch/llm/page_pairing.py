"""Pair each page with the nearest page, by URL path, that contains a different article.

Pages are compared by *outlines*, which store an eight-byte fingerprint per line. They are
deduplicated by host and outline, then numbered by a global sort on host and path. Each page
searches its neighbours within an expanding radius using an equi-join on position, so candidates
are never joined on host alone.
"""

from __future__ import annotations

import os.path
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, expr, struct, when

from millwatch.llm.alignment import common_subsequence
from millwatch.llm.frames import with_global_position
from millwatch.llm.html_lines import ARTICLE, Line
from millwatch.primitives.joins import join_aggregates
from millwatch.workspace import as_work_table

# Columns that identify a distinct page: its host and the digest of its outline.
PAGE_KEY = ["host", "key"]

# How a candidate relates to a page: same article, contains all of the page's lines, or neither.
_COPY, _COVER, _PARTNER = range(3)
# Pages with the same name are duplicates if at least this fraction of their text aligns. For
# declared articles, names may differ if the aligned text also exceeds the maximum notice length.
_ALIGNED_IN_A_COPY, _NOTICE_CHARS = 0.8, 500
# A page is treated as having no unique text once this many different articles fully cover it.
_MAX_EMPTY_PAGE_REJECTIONS = 16
# The search radius is multiplied by this factor on each iteration.
_SEARCH_GROWTH_FACTOR = 4

_LENGTH_BITS = 16
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1
_MATCH_SCHEMA = "distance INT, partner_path STRING, relation INT, shared ARRAY<INT>, marks ARRAY<BIGINT>"
_MATCH_TYPE = pa.struct(
    {
        "distance": pa.int32(),
        "partner_path": pa.string(),
        "relation": pa.int32(),
        "shared": pa.list_(pa.int32()),
        "marks": pa.list_(pa.int64()),
    }
)


def fingerprint_text(text: str) -> int:
    """Pack the text's hash (high bits) and length (low bits) into a BIGINT; 0 for empty text."""
    text_hash = xxhash.xxh3_64_intdigest(text.encode()) >> 1 if text else 0
    return text_hash & ~_MAX_LENGTH | min(len(text), _MAX_LENGTH)


def build_outline(title: str, content: Sequence[Line]) -> tuple[int, bytes]:
    """Return a page's name fingerprint and outline (declared-article flag, line fingerprints)."""
    name = title + "".join(line.text for line in content if line.is_headline)
    declares_article = any(line.zone == ARTICLE for line in content)
    outline = [declares_article, *(fingerprint_text(line.text) for line in content)]
    return fingerprint_text(name), np.array(outline, "<i8").tobytes()


def find_nearest_partners(pages: DataFrame, radius: int = 1) -> DataFrame:
    """Find the nearest partner for each `PAGE_KEY` in ``host, key, path, name, outline`` rows.

    The result has the ``name``, the ``partner_path``, and the indices (``shared``) and fingerprints
    (``marks``) of the lines in common. Pages without a partner are omitted. The nearest path is the
    one with the longest common prefix; ties go to the smallest path within the first search radius
    that reaches one. A partner that contains all of the page's lines is used only as a fallback, in
    which case ``is_covered`` is true.
    """
    first_page = F.min(struct("path", "name", "outline")).alias("first")
    deduped_df = as_work_table(
        pages.groupBy(*PAGE_KEY).agg(first_page).select(*PAGE_KEY, "first.*")
    )
    indexed_df = with_global_position(deduped_df, "host", "path", "key")
    results = _search(indexed_df, indexed_df, 0, radius)
    pending_df = results.filter("NOT is_settled").select(*PAGE_KEY)
    if not pending_df.isEmpty():
        pending_host_pages = results.join(
            pending_df.select("host").distinct(), "host", "semi"
        )
        collapsed_df = as_work_table(
            deduped_df.join(_collapse_duplicate_positions(pending_host_pages), PAGE_KEY)
        )
        prev_radius, prev_state = 0, None
        while not pending_df.isEmpty():
            query_pages = collapsed_df.join(pending_df, PAGE_KEY, "semi")
            radius = radius * _SEARCH_GROWTH_FACTOR
            state = _search(
                query_pages,
                collapsed_df.filter("NOT is_repeat"),
                prev_radius,
                radius,
                prev_state,
            )
            prev_state = pending_df = state.filter("NOT is_settled")
            results = results.unionByName(state)
            prev_radius = radius
    paired_df = results.filter(
        "is_settled AND coalesce(best, cover) IS NOT NULL"
    ).selectExpr(
        *PAGE_KEY,
        "name",
        "best IS NULL AS is_covered",
        "coalesce(best, cover) AS match",
    )
    return paired_df.select(
        "*", "match.partner_path", "match.shared", "match.marks"
    ).drop("match")


def _search(
    pages: DataFrame,
    candidates: DataFrame,
    prev_radius: int,
    radius: int,
    prev_state: DataFrame | None = None,
) -> DataFrame:
    """Update each page's search state with candidates ``(prev_radius, radius]`` positions away.

    Path similarity never increases with distance. A page ``is_settled`` unless a candidate at the
    edge of the radius is nearer than its ``best`` partner, since a better one may then lie beyond.
    """
    position = col("position")
    match = col("match")
    offsets = expr(
        f"concat(sequence({-radius}, {-prev_radius - 1}), sequence({prev_radius + 1}, {radius}))"
    )
    probe_df = pages.withColumn("step", explode(offsets))
    probe_df = probe_df.withColumn("target", position + col("step"))
    lookup_df = candidates.select(
        "host",
        position.alias("target"),
        struct("path", "name", "outline").alias("other"),
    )
    pairs = join_aggregates(probe_df, lookup_df, ["host", "target"])
    compare_udf = arrow_udf(_compare_batch, _MATCH_SCHEMA)
    comparisons = pairs.withColumn(
        "match", compare_udf(struct("path", "name", "outline"), "other")
    ).select(
        *PAGE_KEY,
        "name",
        position,
        when(match["relation"] == _PARTNER, match).alias("best"),
        when(match["relation"] == _COVER, match).alias("cover"),
        (match["relation"] != _PARTNER).cast("long").alias("refusals"),
        ((match["relation"] == _COPY) & (col("step") == -1)).alias("is_repeat"),
        when(F.abs("step") == radius, match["distance"]).alias("edge"),
    )
    if prev_state is not None:
        comparisons = comparisons.unionByName(
            prev_state.drop("edge", "is_settled"), allowMissingColumns=True
        )
    state = comparisons.groupBy(*PAGE_KEY, "name", position).agg(
        *(F.min(name).alias(name) for name in ("best", "cover", "edge")),
        F.sum("refusals").alias("refusals"),
        F.max("is_repeat").alias("is_repeat"),
    )
    is_settled = expr("edge IS NULL OR (best.distance <= edge) IS TRUE")
    is_settled |= col("refusals") >= _MAX_EMPTY_PAGE_REJECTIONS
    return as_work_table(state.withColumn("is_settled", is_settled))


def _collapse_duplicate_positions(pages: DataFrame) -> DataFrame:
    """Assign each page flagged ``is_repeat`` the same ``position`` as the preceding page.

    This lets the search skip a run of consecutive duplicates of any length in one step.
    """
    flagged_df = pages.select(*PAGE_KEY, "is_repeat", col("position").alias("place"))
    # Duplicates are numbered first, so each one's position is the count of duplicates before it.
    ordered_df = (
        with_global_position(flagged_df, "place")
        .drop("place")
        .withColumnRenamed("position", "place")
    )
    duplicate_run_id = col("place") - col("position") - 1
    original_run_id = col("position") - flagged_df.filter("is_repeat").count()
    renumbered_df = with_global_position(ordered_df, desc("is_repeat"), "place")
    run_id = when(col("is_repeat"), duplicate_run_id).otherwise(original_run_id)
    return renumbered_df.select(*PAGE_KEY, "is_repeat", run_id.alias("position"))


def _compare_batch(pages: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(map(_compare, pages.to_pylist(), others.to_pylist()), _MATCH_TYPE)


def _compare(page: dict, other: dict) -> tuple:
    """Return a `_MATCH_SCHEMA` tuple. Duplicates are detected by text overlap, ignoring markup."""
    distance = -len(os.path.commonprefix([page["path"], other["path"]]))
    left, right = (np.frombuffer(record["outline"], "<i8") for record in (page, other))
    declares_article, left, right = left[0], left[1:], right[1:]
    shared_indices = common_subsequence(left, right[right != 0])
    aligned_chars, *lengths = (
        int((fingerprints & _MAX_LENGTH).sum())
        for fingerprints in (left[shared_indices], left, right)
    )

    # Without a declared article, a page's lines include template text shared by all other pages.
    if declares_article:
        is_similar = page["name"] == other["name"] or aligned_chars > _NOTICE_CHARS
    else:
        is_similar = page["name"] == other["name"] != 0
    threshold = (
        _ALIGNED_IN_A_COPY * (min if declares_article else max)(lengths)
        if is_similar
        else max(lengths)
    )
    if aligned_chars >= threshold or page["path"] == other["path"]:
        return distance, other["path"], _COPY, [], []
    relation = _COVER if aligned_chars == lengths[0] else _PARTNER
    return distance, other["path"], relation, shared_indices, left[shared_indices]
