"""Detect and remove cross-site boilerplate: lines that appear on many different sites.

Detection uses a line's distinct site count rather than its frequency, so repeats within one site
have no effect. Lines are compared by a 64-bit hash after trimming whitespace.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millwatch.llm.frames import prepare_join_side, unique_column_name, text_or_empty
from millwatch.workspace import as_work_table

_WHITESPACE = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold are recounted exactly.
_MARGIN_STD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``line_hash, n_sites, is_exact`` for each line found on at least ``min_sites`` sites.

    HyperLogLog sketches of 2^``sketch_bits`` registers are merged before the shuffle, so even a hot
    key costs one small row per task. Lines whose estimate is close to ``min_sites`` are then
    counted exactly. All rows with a null site count as one site, and blank lines are ignored.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    occurrences = _lines(docs, xxhash64(site).alias("site"))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    margin = math.ceil(
        _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    n_sites = col("n_sites")
    estimates = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
    estimates = as_work_table(estimates.filter(n_sites >= min_sites - margin))
    is_above_margin = n_sites > min_sites + margin

    borderline = prepare_join_side(
        estimates.filter(~is_above_margin).select("line_hash")
    )
    counts = occurrences.join(borderline, "line_hash", "semi").groupBy("line_hash")
    counts = counts.agg(count_distinct("site").alias("n_sites")).filter(
        n_sites >= min_sites
    )
    return counts.withColumn("is_exact", lit(True)).unionByName(
        estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from ``text`` and count them per row.

    All rows are returned, with their other lines unchanged and in order, whatever the text length.
    Null and boilerplate-only texts become empty. Null ids and duplicate rows are processed like any
    other. An existing ``n_removed_lines`` column is overwritten. Empty input gives an empty result.
    """
    text = text_or_empty()
    text_hash = xxhash64(docs["text"])
    doc_lines = _lines(docs, col("doc_id"), text_hash.alias("text_hash"))
    matched = doc_lines.join(
        prepare_join_side(lines.select("line_hash")), "line_hash", "semi"
    )
    removals = matched.groupBy("doc_id", "text_hash").agg(
        collect_set("place").alias("places")
    )

    temp_name = unique_column_name(docs, "cut")
    removal = col(temp_name)
    removals = prepare_join_side(
        removals.select(struct("*").alias(temp_name)), size(removal["places"]) + 4
    )
    join_cond = removal["doc_id"].eqNullSafe(docs["doc_id"]) & (
        removal["text_hash"] == text_hash
    )
    cleaned = when(removal.isNull(), text).otherwise(
        _remove_lines_at(text, removal["places"])
    )
    n_removed = coalesce(array_size(removal["places"]), lit(0)).cast("long")
    joined = docs.join(removals, join_cond, "left")
    return joined.withColumns({"text": cleaned, "n_removed_lines": n_removed}).drop(
        temp_name
    )


def _lines(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode ``text`` into non-blank lines, giving each one's index ``place`` and ``line_hash``."""
    exploded = posexplode(split("text", "\n")).alias("place", "line")
    trimmed = btrim("line", lit(_WHITESPACE))
    lines = docs.select(*extra_cols, "text").select("*", exploded).filter(trimmed != "")
    return lines.withColumn("line_hash", xxhash64(trimmed)).drop("text", "line")


def _remove_lines_at(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per remaining line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
