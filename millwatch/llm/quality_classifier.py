"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

Two views describe each document. The *content* view covers its words, word shapes and repetition.
The *metadata* view covers its layout and columns such as source, language and size. Each view is a
naive Bayes model over a few fields of hashed features, calibrated on held-out labels. In each
co-training round, one view's confident predictions on the unlabelled documents become pseudo-labels
for the other. A final logistic regression blends the two calibrated views.

Training only counts features, so each round is one pass over a compact feature table, and nothing
larger than the fixed feature space or the bounded label set is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from millwatch.llm import labelled
from millwatch.llm.batches import (
    hash_strings,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    make_text_udf,
)
from millwatch.llm.frames import text_or_empty, with_derived
from millwatch.workspace import as_work_table

_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}
# Feature id = field index * _HASH_BUCKETS + bucket within the field.
_HASH_BUCKETS = 1 << 16
_CONTENT_FIELDS = ("words", "repetition", "common shapes", "rare shapes")


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for fitting a model on the true labels of at most ``max_labelled`` documents.

    ``metadata`` lists the columns of the metadata view. ``exchanges`` is the number of co-training
    rounds, and ``confidence`` is the minimum calibrated probability for a pseudo-label. Each
    feature is smoothed with ``prior`` pseudo-counts.
    """

    metadata: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 200_000
    exchanges: int = 2
    confidence: float = 0.95
    prior: float = 10.0

    def __post_init__(self) -> None:
        if not 0.5 < self.confidence < 1:
            raise ValueError("confidence must be between 0.5 and 1")


class QualityModel(NamedTuple):
    """Per-view feature ``log_odds`` (a row per field) and ``scales`` that calibrate their means."""

    metadata: tuple[str, ...]
    log_odds: dict[str, np.ndarray]
    scales: dict[str, labelled.LogisticModel]
    blend: labelled.LogisticModel

    def logits(self, means: Column) -> dict[str, Column]:
        """Return each view's calibrated log-odds that a document is good."""
        return {
            view: calibrator.logit(
                [means[view][field] for field in range(len(calibrator.slopes))]
            )
            for view, calibrator in self.scales.items()
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Fit a model on all of ``docs``, where ``labels`` marks a subset as good (1) or bad (0).

    Documents with any other label, no label or a null id are treated as unlabelled. Duplicate rows
    are each counted. With no labels (e.g. an empty table), the model scores every document 0.5.
    """
    features = docs.select(
        "doc_id",
        labelled.is_calibration_row(text_or_empty()).alias("withheld"),
        *(
            column.alias(view)
            for view, column in _features(docs, settings.metadata).items()
        ),
    )
    sampled_labels = labelled.sample_labels(labels, label_col, settings.max_labelled)
    features = as_work_table(features.join(sampled_labels, "doc_id", "left"))
    is_labelled = col("label").isNotNull()
    holdout_df = features.filter(is_labelled & col("withheld")).groupBy("doc_id")
    holdout_df = holdout_df.agg(F.min(struct("label", *_TEACHER_VIEW)).alias("row"))
    holdout_df = as_work_table(holdout_df.select("row.*"))
    train_df = features.filter(~is_labelled | ~col("withheld"))
    field_counts = {
        "content": len(_CONTENT_FIELDS),
        "metadata": len(_metadata_fields(docs, settings.metadata)),
    }

    def fit_model(examples: DataFrame) -> QualityModel:
        log_odds = _feature_log_odds(examples, field_counts, settings.prior)
        return QualityModel(
            settings.metadata, log_odds, *_calibrate(log_odds, holdout_df)
        )

    true_labels = {f"{view}_label": col("label") for view in _TEACHER_VIEW}
    model = fit_model(train_df.filter(is_labelled).withColumns(true_labels))
    for _ in range(settings.exchanges):
        model = fit_model(_with_exchanged_labels(train_df, model, settings.confidence))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, ``content_score`` and ``metadata_score`` columns to ``docs``.

    Each is the probability that the document is good. Rows are scored independently on their full
    text, without a shuffle, so duplicate rows get the same scores. Null text is treated as empty,
    and null metadata as an ordinary value. Existing columns with these names are overwritten, and
    empty input gives empty output.
    """

    def build_score_columns(means: Column) -> dict[str, Column]:
        logits = model.logits(means)
        return {
            "quality_score": labelled.sigmoid(model.blend.logit(list(logits.values()))),
            **{
                f"{view}_score": labelled.sigmoid(logit)
                for view, logit in logits.items()
            },
        }

    features = _features(docs, model.metadata)
    return with_derived(
        docs,
        _field_means(docs.sparkSession, model.log_odds, features),
        build_score_columns,
    )


def _features(docs: DataFrame, metadata: Sequence[str]) -> dict[str, Column]:
    buckets = (
        pmod(xxhash64(value), lit(_HASH_BUCKETS))
        for value in _metadata_fields(docs, metadata)
    )
    return {
        "content": make_text_udf(_content_features, "ARRAY<INT>")(text_or_empty()),
        "metadata": array(
            *(
                bucket.cast("int") + i * _HASH_BUCKETS
                for i, bucket in enumerate(buckets)
            )
        ),
    }


def _metadata_fields(docs: DataFrame, columns: Sequence[str]) -> list[Column]:
    def to_log_bucket(value: Column, buckets_per_doubling: int) -> Column:
        return floor(buckets_per_doubling * log2(F.abs(value.cast("double")) + 1))

    text = text_or_empty()
    n_bytes = octet_length(text)
    n_lines, n_words = (
        1 + n_bytes - octet_length(replace(text, lit(sep))) for sep in "\n "
    )
    layout_fields = [
        to_log_bucket(n_lines, 1),
        to_log_bucket(n_bytes / n_lines, 2),
        to_log_bucket(n_bytes / n_words, 8),
    ]
    column_fields = [
        (
            to_log_bucket(docs[name], 1)
            if isinstance(field.dataType, NumericType)
            else docs[name]
        )
        for name, field in zip(columns, docs.select(*columns).schema)
    ]
    return [*column_fields, *layout_fields]


def _content_features(texts: pa.Array) -> pa.Array:
    """Extract each text's distinct words, word shape frequencies and distinct bigram ratio."""
    vocabulary, word_ids, offsets = split_words(texts)
    doc_indices = offsets_to_parent_indices(offsets)
    n_words = np.maximum(np.diff(offsets), 1)

    def count_buckets_per_doc(
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets = (hashes % np.uint64(_HASH_BUCKETS)).astype(np.int64)
        keys, counts = np.unique(
            doc_indices * _HASH_BUCKETS + buckets[word_ids], return_counts=True
        )
        return *np.divmod(keys, _HASH_BUCKETS), counts

    word_doc_indices, words, _ = count_buckets_per_doc(
        hash_strings(pc.utf8_lower(vocabulary))
    )

    shape_doc_indices, shapes, counts = count_buckets_per_doc(_shape_hashes(vocabulary))
    rarity = np.minimum(
        np.log2(n_words[shape_doc_indices] / counts).astype(np.int64), 7
    )
    # A few shapes make up most of a text. Use separate fields so the many rare ones don't dilute them.
    shapes = (
        np.where(rarity < 3, 2, 3) * _HASH_BUCKETS
        + (shapes * 8 + rarity) % _HASH_BUCKETS
    )

    base = max(len(vocabulary), 1)
    bigrams = ((doc_indices[1:] * base + word_ids[1:]) * base + word_ids[:-1])[
        doc_indices[1:] == doc_indices[:-1]
    ]
    bigram_doc_indices = np.unique(bigrams, return_counts=True)[0] // base**2
    bigram_ratio_buckets = (
        10 * (np.bincount(bigram_doc_indices, minlength=len(texts)) + 1) // n_words
    )

    feature_doc_indices = np.concatenate(
        [word_doc_indices, shape_doc_indices, np.arange(len(texts))]
    )
    features = np.concatenate([words, shapes, _HASH_BUCKETS + bigram_ratio_buckets])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(feature_doc_indices, minlength=len(texts))),
        features[np.argsort(feature_doc_indices, kind="stable")].astype(np.int32),
    )


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, defined by its punctuation pattern and casing."""
    patterns = pc.replace_substring_regex(
        words, r"[\pL\pM\pN]+", "a"
    ).dictionary_encode()
    hashes = hash_strings(patterns.dictionary)[patterns.indices.to_numpy()]
    for bit, case_check in enumerate(
        ["utf8_is_lower", "utf8_is_upper", "utf8_is_title"]
    ):
        hashes ^= pc.call_function(case_check, [words]).cast(
            pa.uint64()
        ).to_numpy() << np.uint64(bit)
    return hashes


def _feature_log_odds(
    examples: DataFrame, fields: dict[str, int], prior: float
) -> dict[str, np.ndarray]:
    """Fit naive Bayes log-odds for both views in one pass, each using its own ``<view>_label``."""
    stack_args = ", ".join(f"'{view}', {view}_label, {view}" for view in fields)
    unpivoted_df = examples.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (view, label, features)"
    )
    label = col("label")
    counts = (
        unpivoted_df.filter(label.isNotNull())
        .select("view", label, explode("features").alias("feature"))
        .groupBy("view", "feature")
        .agg(F.sum(label).alias("good"), F.sum(1 - label).alias("bad"))
        .toArrow()
    )
    log_odds = {}
    for view, n_fields in fields.items():
        view_counts = counts.filter(pc.equal(counts["view"], view))
        pos_counts, neg_counts = np.zeros((2, n_fields, _HASH_BUCKETS))
        pos_counts.put(
            view_counts["feature"].to_numpy(), view_counts["good"].to_numpy()
        )
        neg_counts.put(view_counts["feature"].to_numpy(), view_counts["bad"].to_numpy())
        base_rate = (pos_counts.sum(1, keepdims=True) + 1) / (
            (pos_counts + neg_counts).sum(1, keepdims=True) + 2
        )
        log_odds[view] = np.log(
            labelled.smoothed_odds(pos_counts, neg_counts, base_rate, prior)
        )
    return log_odds


def _calibrate(
    log_odds: dict[str, np.ndarray], holdout_df: DataFrame
) -> tuple[dict[str, labelled.LogisticModel], labelled.LogisticModel]:
    """Fit each view's calibrator, and then the blending model, on the held-out labels."""
    means = _field_means(holdout_df.sparkSession, log_odds, holdout_df)
    rows = sorted(holdout_df.select("label", means.alias("means")).collect())
    labels = np.array([row.label for row in rows])
    calibrators, logits = {}, []
    for view, table in log_odds.items():
        scores = np.array([row.means[view] for row in rows]).reshape(-1, len(table))
        uncalibrated = labelled.LogisticModel(0.0, (1.0,) * len(table))
        calibrators[view] = labelled.fit_logistic(scores, labels, uncalibrated)
        logits.append(calibrators[view].intercept + scores @ calibrators[view].slopes)
    uniform_blend = labelled.LogisticModel(0.0, (0.5, 0.5))
    return calibrators, labelled.fit_logistic(
        np.column_stack(logits), labels, uniform_blend
    )


def _with_exchanged_labels(
    rows: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Add each ``<view>_label``: the true label, or else the other view's confident prediction."""
    logit_threshold = math.log(confidence / (1 - confidence))

    def build_label_columns(means: Column) -> dict[str, Column]:
        pseudo_labels = {
            view: when(logit >= logit_threshold, 1).when(logit <= -logit_threshold, 0)
            for view, logit in model.logits(means).items()
        }
        return {
            f"{view}_label": coalesce("label", pseudo_labels[_TEACHER_VIEW[view]])
            for view in pseudo_labels
        }

    return with_derived(
        rows, _field_means(rows.sparkSession, model.log_odds, rows), build_label_columns
    )


def _field_means(
    spark: SparkSession,
    log_odds: dict[str, np.ndarray],
    features: DataFrame | dict[str, Column],
) -> Column:
    """Return a struct with one array per view holding the row's mean log-odds for each field."""
    broadcast_log_odds = spark.sparkContext.broadcast(log_odds)

    def build_means_column(view: str) -> Column:
        @arrow_udf("ARRAY<DOUBLE>")
        def compute_field_means(batch: pa.Array) -> pa.Array:
            table = broadcast_log_odds.value[view]
            feature_ids = batch.flatten().to_numpy()
            doc_indices = offsets_to_parent_indices(
                sizes_to_offsets(batch.value_lengths().to_numpy())
            )
            group_ids = doc_indices * len(table) + feature_ids // _HASH_BUCKETS
            n_groups = len(batch) * len(table)
            sums = np.bincount(group_ids, table.take(feature_ids), n_groups)
            means = sums / np.maximum(np.bincount(group_ids, minlength=n_groups), 1)
            return pa.ListArray.from_arrays(
                np.arange(0, n_groups + 1, len(table)), means
            )

        return compute_field_means(features[view]).alias(view)

    return struct(*map(build_means_column, log_odds))
