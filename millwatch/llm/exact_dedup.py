"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

The hash finds candidate duplicates and the byte comparison confirms them. The comparison aggregates
over (hash, content), so each task reduces its part of a large group to one row before the shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from millwatch.llm.frames import prepare_join_side, text_or_empty
from millwatch.primitives.joins import join_aggregates, prefilter
from millwatch.workspace import as_work_table


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 hash of ``content`` as binary."""
    return unhex(md5(content))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def group_exact_duplicates(
    docs: DataFrame,
    keep: Callable[[str], Column] = F.min,
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Add ``keep_id, group_size, kept`` to every row of ``docs`` and drop the text column.

    Rows with byte-identical text form a group, and ``keep`` selects the ID to retain. Null and empty
    texts share a group, and texts are never truncated. A null ID is selected only if the group has
    no other. Fully identical rows each count towards ``group_size`` and get the same result.
    Existing columns with these three names are replaced, and empty input produces empty output.
    """
    content = text_or_empty()
    rows = docs.select(_non_text_struct(docs), "doc_id", content, hash_of(content))
    rows = rows.toDF("row", "doc_id", "content", "hash")

    def group_by_content(df: DataFrame) -> DataFrame:
        group_summary = struct(
            keep("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return df.groupBy("hash", "content").agg(group_summary.alias("verdict"))

    hashed = as_work_table(rows.drop("content"))
    candidates = prefilter(rows, _filter_to_duplicate_hashes(hashed), ["doc_id"])
    groups = as_work_table(group_by_content(candidates).drop("content"))
    annotated = hashed.join(groups, "hash", "left")
    collisions = _find_duplicate_hashes(groups)
    if not collisions.isEmpty():
        texts = prefilter(rows, collisions, ["hash"]).join(collisions, "hash", "semi")
        colliding = join_aggregates(
            texts, group_by_content(texts), ["hash", "content"]
        ).drop("content")
        non_colliding = hashed.join(collisions, "hash", "anti").join(
            groups, "hash", "left"
        )
        annotated = non_colliding.unionByName(colliding)

    keep_id = coalesce("verdict.keep_id", "doc_id")
    output_row = (
        col("row")
        .withField("keep_id", keep_id)
        .withField("group_size", coalesce("verdict.group_size", lit(1)))
        .withField("kept", keep_id.eqNullSafe(col("doc_id")))
    )
    return annotated.select(output_row.alias("row")).select("row.*")


def drop_exact_duplicates(
    docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the smallest ID unchanged.

    Null and empty texts are equal, null IDs sort last, and fully identical rows collapse to one.
    Ties on text and ID are broken by the other columns as JSON. Empty input produces empty output.
    """
    content = text_or_empty()
    id_hash = xxhash64(docs["doc_id"])
    hashed = as_work_table(
        docs.select(id_hash.alias("id_hash"), hash_of(content).alias("hash"))
    )
    candidate_keys = prepare_join_side(
        _filter_to_duplicate_hashes(hashed).select("id_hash").distinct()
    )
    is_candidate = id_hash == candidate_keys["id_hash"]
    sort_key = struct(col("doc_id").isNull(), "doc_id", to_json(_non_text_struct(docs)))
    candidates = docs.join(candidate_keys, is_candidate, "semi")
    candidates = candidates.select(hash_of(content), content, struct("*"), sort_key)
    deduplicated = candidates.toDF("hash", "content", "row", "rank").groupBy(
        "hash", "content"
    )
    deduplicated = deduplicated.agg(min_by("row", "rank").alias("row")).select("row.*")
    return docs.join(candidate_keys, is_candidate, "anti").union(deduplicated)


def _non_text_struct(docs: DataFrame) -> Column:
    return struct(
        *(docs[index] for index, name in enumerate(docs.columns) if name != "text")
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1").select("hash")


def _filter_to_duplicate_hashes(df: DataFrame) -> DataFrame:
    return join_aggregates(df, _find_duplicate_hashes(df), ["hash"], "semi")
