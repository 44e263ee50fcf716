"""Extract the main text of each web page by diffing it against its partner, the nearest by URL.

Pages on the same host with similar paths share a template. Their text lines are aligned by longest
common subsequence, and shared lines are removed. Diffing alone would keep rotating adverts and
menus, and would remove a paragraph that two articles legitimately share. Boilerplate identified by
the markup is therefore removed first, and prose in an ``<article>`` is removed only if nearly all
page pairs on the host share it.

Each page is parsed once into a work table of compressed lines. `millwatch.llm.page_pairing` then
operates on hashes, and only pages whose text depends on a partner are shuffled to join its results.
"""

from __future__ import annotations

import json
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    xxhash64,
    zeroifnull,
)

from millwatch.llm.batches import make_text_udf
from millwatch.llm.frames import prepare_join_side, text_or_empty
from millwatch.llm.html_content import (
    select_content_lines,
    depends_on_partner,
    select_main_lines,
)
from millwatch.llm.html_lines import Line, parse_page_lines
from millwatch.llm.page_pairing import (
    PAGE_KEY,
    fingerprint_text,
    find_nearest_partners,
    build_outline,
)
from millwatch.primitives.joins import join_aggregates
from millwatch.workspace import as_work_table

# Captures the host and the path with its query string, skipping any scheme and user info.
_URL = r"(?s)^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
# Minimum fraction and number of a host's articles that must share a line with their partners for
# it to count as part of the host's template.
_TEMPLATE_SHARE, _TEMPLATE_ARTICLES = 0.9, 3

_PARSED_SCHEMA = "lines BINARY, needs_partner BOOLEAN, name BIGINT, outline BINARY"
_PARSED_TYPE = pa.struct(
    {
        "lines": pa.binary(),
        "needs_partner": pa.bool_(),
        "name": pa.int64(),
        "outline": pa.binary(),
    }
)


def extract_main_text(
    pages: DataFrame, neighbours: int = 1, explain: bool = False
) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row, returning ``page_id, url, text``.

    ``text`` contains the page's blocks in order, with character references decoded and whitespace
    collapsed. The partner is the nearest page by path, among the host's other URLs, that is neither
    empty nor a duplicate. The search starts with ``neighbours`` pages on each side and expands as
    needed; ties among the pages searched are broken by the smallest path. ``explain`` adds
    ``partner_path`` and ``n_shared_lines``, at the cost of shuffling all pages.

    Without a partner, as for a null URL or a host's only article, only the markup is used. Null or
    empty HTML produces empty text, and pages are never truncated. Null IDs and duplicate rows are
    processed like any other row, other columns are ignored, and empty input produces empty output.
    """
    parsed = as_work_table(
        pages.select(
            "page_id",
            "url",
            nullif(lower(regexp_extract("url", _URL, 1)), lit("")).alias("host"),
            make_text_udf(_parse_batch, _PARSED_SCHEMA)(text_or_empty("html")).alias(
                "page"
            ),
        ).select("page_id", "url", "host", "page.*")
    ).withColumns({"key": xxhash64("outline"), "path": regexp_extract("url", _URL, 2)})
    partners = find_nearest_partners(
        parsed.dropna(subset=["host", "outline"]), neighbours
    )

    needs_partner = col("needs_partner") | lit(explain)
    pairing_results = partners.select(*PAGE_KEY, "partner_path", "shared")
    annotated = (
        join_aggregates(parsed.filter(needs_partner), pairing_results, PAGE_KEY, "left")
        .unionByName(parsed.filter(~needs_partner), allowMissingColumns=True)
        .join(_build_host_templates(partners), "host", "left")
    )
    text = arrow_udf(_extract_batch, "STRING")("lines", "shared", "template").alias(
        "text"
    )
    n_shared = zeroifnull(array_size("shared")).cast("long").alias("n_shared_lines")
    return annotated.select(
        "page_id", "url", text, *(["partner_path", n_shared] if explain else [])
    )


def _build_host_templates(partners: DataFrame) -> DataFrame:
    """Collect each host's ``template`` line fingerprints; the list is bounded by page length."""
    # Versions of an article that were not detected as duplicates still share the same name.
    article_key = coalesce(nullif(col("name"), lit(0)), col("key"))
    paired = partners.filter("NOT is_covered").select(
        "host", article_key.alias("article"), "marks"
    )
    n_articles = count_distinct("article")
    host_counts = paired.groupBy("host").agg(n_articles.alias("of_host"))
    line_counts = paired.withColumn("mark", explode("marks"))
    line_counts = line_counts.groupBy("host", "mark").agg(n_articles.alias("n"))
    common_lines = join_aggregates(
        line_counts.filter(col("n") >= _TEMPLATE_ARTICLES), host_counts, ["host"]
    )
    common_lines = common_lines.filter(col("n") >= _TEMPLATE_SHARE * col("of_host"))
    templates = common_lines.groupBy("host").agg(collect_list("mark").alias("template"))
    return prepare_join_side(templates, size("template") + octet_length("host") / 8)


def _parse_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(_parse, pages.to_pylist()), _PARSED_TYPE)


def _parse(html: str) -> tuple:
    """Parse a page into a `_PARSED_SCHEMA` tuple.

    A page with no main text has no outline and is excluded from pairing.
    """
    title, lines = parse_page_lines(html)
    content = select_content_lines(lines)
    packed = zlib.compress(json.dumps(content, ensure_ascii=False).encode())
    if not select_main_lines(content):
        return packed, False, None, None
    return packed, depends_on_partner(content), *build_outline(title, content)


def _extract_batch(pages: pa.Array, shared: pa.Array, templates: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (pages, shared, templates))
    return pa.array(map(_extract, *columns), pa.string())


def _extract(
    packed: bytes, shared: list[int] | None, template: list[int] | None
) -> str:
    content = [Line(*line) for line in json.loads(zlib.decompress(packed))]
    fingerprints = set(template or ())
    template_indices = [
        i
        for i, line in enumerate(content)
        if fingerprints and fingerprint_text(line.text) in fingerprints
    ]
    return " ".join(
        line.text for line in select_main_lines(content, shared or (), template_indices)
    )
