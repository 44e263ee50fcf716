"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains these tables as ``<name>.parquet``:

- documents: ``doc_id, text, lang, source, n_chars``
- labels: ``doc_id, quality, toxic``, with 0/1 labels for a subset of the documents
- pages: ``page_id, url, html``
- conversations: ``conv_id, turn, role, text``

Queries return digests of large outputs, so that two runs can be compared without storing them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.llm import byte_bpe, chat_markup
from millwatch.llm.batches import set_default_batch_size
from millwatch.llm.chat import format_conversations
from millwatch.llm.exact_dedup import group_exact_duplicates, lower_ascii
from millwatch.llm.frames import text_or_empty, get_column_type
from millwatch.llm.html_extraction import extract_main_text
from millwatch.llm.line_dedup import remove_lines, find_boilerplate_lines
from millwatch.llm.manifest import (
    Manifest,
    ManifestLayout,
    compute_root_from_proof,
    proof_siblings,
)
from millwatch.llm.near_dedup import NearDedupSettings, group_near_duplicates
from millwatch.llm.packing import pack_pieces
from millwatch.llm.prefix_trie import build_prefix_trie
from millwatch.llm.quality_classifier import fit_quality, score_quality
from millwatch.llm.quality_rules import apply_rules
from millwatch.llm.secret_scan import NOVEL, SECRET_PATTERNS, ScanSettings, scan_secrets
from millwatch.llm.tokenizing import ID_TYPE, tokenize_into_pieces, tokenizer_file
from millwatch.llm.toxicity import fit_toxicity, score_toxicity
from millwatch.plans.dataset import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Ids that differ only in this many low-order bits are collected into one list.
_RANGE_BITS = 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply `set_default_batch_size` to the session and read a table from ``data_dir``."""
    set_default_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return table(spark, data_dir, "labels").where(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality probability and its score from each view.

    A score of exactly `QUALITY_THRESHOLD` counts as high quality.
    """
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)))
    is_high_quality = col("quality_score") >= QUALITY_THRESHOLD
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("quality_score").alias("score"),
        is_high_quality.cast("int").alias("predicted"),
        is_high_quality.alias("kept"),
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of significant passages."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxic_passages").alias("n_passages"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    lowercase_text = lower_ascii(text_or_empty())
    docs = table(spark, data_dir, "documents").select(
        "doc_id", lowercase_text.alias("text")
    )
    groups = group_exact_duplicates(
        docs.withColumn("text_sha256", sha2("text", 256)), keep=F.max
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag, and a kept flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_results = apply_rules(table(spark, data_dir, "documents"), report=count_cols)
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return rule_results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    docs = table(spark, data_dir, "documents")
    return group_near_duplicates(docs, NearDedupSettings(shingle_words=4))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        expr(f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    docs = table(spark, data_dir, "documents")
    return remove_lines(docs, find_boilerplate_lines(docs)).select(
        "doc_id", "text", "n_removed_lines"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with known-pattern counts and their digest.

    A known pattern's span covers the full match, so an assignment's includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    docs = table(spark, data_dir, "documents")
    return scan_secrets(docs, settings=ScanSettings(whole_matches=True)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(NOVEL)).cast("long").alias("n_novel"),
    )


def manifest_audit(docs: DataFrame, text_to_verify: Column) -> DataFrame:
    """Return each document's entry in the manifest of ``docs`` and verify a text against it.

    A row is ``verified`` if the leaf hash of ``text_to_verify`` and the document's inclusion proof
    reproduce the Merkle root.
    """
    layout = ManifestLayout()
    docs_with_leaf = docs.select(
        *layout.fields, layout.leaf(text=text_to_verify).alias("presented_leaf")
    )
    manifest = Manifest(docs_with_leaf, layout, keep=["doc_id", "presented_leaf"])
    audit = manifest.entries().select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root()).cast("string").alias("root"),
        sha2(proof_siblings(col("proof")), 256).alias("proof_sha256"),
        compute_root_from_proof(col("presented_leaf"), col("proof")).alias(
            "folded_root"
        ),
    )
    return audit.withColumn("verified", col("folded_root") == col("root"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the conversations that end there.

    The digest covers the conversation ids, sorted ascending and comma-separated. Ids are first
    aggregated in bounded ranges. Partial digests cannot be merged, so each node's ranges are then
    streamed through a single task, in order.
    """

    def digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in batch.to_pylist())
        rows = (
            {
                "node": node,
                "ends_sha256": _joined_digest(row["ids"] for row in node_ranges),
            }
            for node, node_ranges in groupby(ranges, lambda row: row["node"])
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    trie = build_prefix_trie(turns, conversations)
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    digests = (
        trie.endings.where("conv_id IS NOT NULL")
        .groupBy("node", shiftright("conv_id", _RANGE_BITS).alias("range"))
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "range")
        .mapInArrow(digest_ranges, "node BIGINT, ends_sha256 STRING")
    )
    nodes = trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": _joined_digest([])}
    )
    report_cols = (
        "depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
    )
    return nodes.select("conv_id", *report_cols, "ends_sha256")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then compute each conversation's digests from its markup and loss mask.

    The turns digest covers each role and text, each followed by a newline. The loss digest covers
    the unescaped text that contributes to the loss. Partial digests cannot be merged, so the parts
    of a split conversation are streamed through a single task, in order.
    """
    schema = StructType.fromDDL(
        f"conv_id {get_column_type(turns, 'conv_id')}, n_turns BIGINT, turns_sha256 STRING, "
        "loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT, rewrites_history BOOLEAN"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_digest_conversation_parts(group))
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    formatted = format_conversations(turns)
    split_convs = formatted.where("is_split").repartition("conv_id")
    split_convs = split_convs.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_conversations, schema
    )
    return (
        formatted.where("NOT is_split")
        .mapInArrow(digest_conversations, schema)
        .union(split_convs)
    )


def _joined_digest(texts: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for i, text in enumerate(texts):
        digest.update(f",{text}".encode() if i else text.encode())
    return digest.hexdigest()


def _digest_conversation_parts(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        markup = part["text"]
        for role, text in chat_markup.parse(markup):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["spans"]:
            if span["has_loss"]:
                text = chat_markup.unescape(
                    markup[span["text_start"] : span["text_end"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
        formatted_chars += len(markup)
        rewrites_history |= part["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
