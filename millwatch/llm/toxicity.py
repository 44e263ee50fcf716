"""Detect toxic passages as maximum-scoring segments of a text's token log-odds.

Each token is scored by its log-odds of occurring in a toxic document, smoothed with a Dirichlet
prior (Monroe et al., 2008). Neutral tokens score slightly below zero, so a segment scores highly
only where toxic tokens cluster. A single linear scan finds all maximal segments (Ruzzo and Tompa,
1999). The top segment score of a clean text follows a length-dependent extreme-value distribution
(Karlin and Altschul, 1990), which gives each segment a p-value. As a result, long texts neither
dilute a short insult nor get flagged for their length alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    length,
    lit,
    log,
    log1p,
    split,
    substring,
    transform,
    zeroifnull,
)

from millwatch.llm import labelled
from millwatch.llm.batches import (
    WorkerCache,
    TokenizedTexts,
    split_words,
    make_text_udf,
)
from millwatch.llm.frames import text_or_empty, with_derived
from millwatch.llm.near_dedup import NearDedupSettings, group_near_duplicates
from millwatch.workspace import as_work_table

# Minimum penalty per background token. Even when toxic tokens are very rare, two that are thousands
# of tokens apart must not merge into one passage.
_MIN_DRIFT = 0.01
# Default calibration without labelled data: a p-value of 0.001 maps to a score near 0.8.
_DEFAULT_SCALE = labelled.LogisticModel(-7.0, (4.0,))
_SCAN_SCHEMA = (
    "n_tokens BIGINT, segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting a model on at most ``max_labelled`` labelled documents.

    A *term* is a token, or a stem of ``stem_chars`` characters that pools tokens too rare to score
    individually. Each term is smoothed with ``prior`` pseudo-counts. It enters the lexicon if its
    absolute log-odds reach ``min_log_odds`` and its absolute z-score reaches ``min_z``. A segment
    with a p-value of at most ``significance`` is a toxic passage. Every labelled text is used for
    training, but n confirmed near-duplicates (configured by ``copies``) get a weight of 1/n each.

    Every occurrence of a toxic token contributes: the k-th in a text is weighted by
    ``k ** (-ambiguous_odds / odds)``. The sum therefore diverges for a repeated insult, but
    converges for a word with odds below ``ambiguous_odds``, which may just be the text's topic.
    """

    max_labelled: int = 100_000
    stem_chars: int = 5
    prior: float = 2.0
    min_log_odds: float = 1.0
    min_z: float = 4.5
    ambiguous_odds: float = 10.0
    significance: float = 0.05
    copies: NearDedupSettings = NearDedupSettings()


class Lexicon(NamedTuple):
    """Per-term log-odds and a background score for all other tokens. Stems end in a hyphen."""

    log_odds: dict[str, float]
    background: float
    stem_chars: int
    ambiguous_odds: float


class NullModel(NamedTuple):
    """Null distribution of segment scores in clean text.

    The expected number of segments scoring at least x is ``exp(log_rate - decay * x)`` per token.
    """

    log_rate: float
    decay: float
    significance: float

    def surprises(self, scan: Column) -> Column:
        """Add ``surprise``, the negative log p-value under the null model, to each segment."""

        def neg_log_p_value(segment: Column) -> Column:
            log_expected = (
                log(scan["n_tokens"]) + self.log_rate - self.decay * segment["score"]
            )
            # If the p-value underflows, use the expected count, which it equals in the limit.
            return -coalesce(log(-expm1(-exp(log_expected))), log_expected)

        return transform(
            scan["segments"], lambda s: s.withField("surprise", neg_log_p_value(s))
        )

    def passages(self, segments: Column) -> Column:
        """Filter the output of `surprises` to the statistically significant segments."""
        return F.filter(
            segments, lambda s: s["surprise"] >= -math.log(self.significance)
        )

    def evidence(self, segments: Column) -> Column:
        """Return log1p of the total passage surprise, falling back to the top segment's."""
        total = aggregate(
            self.passages(segments)["surprise"], lit(0.0), lambda acc, x: acc + x
        )
        return log1p(greatest(total, array_max(segments["surprise"])))


class ToxicityModel(NamedTuple):
    """The lexicon, null model and logistic calibration fitted by `fit_toxicity`."""

    lexicon: Lexicon
    chance: NullModel
    scale: labelled.LogisticModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and duplicates of a text count as one example. Unless
    both classes are present (e.g. for empty input), no token is toxic and the model flags nothing.
    """
    labels = labelled.sample_labels(labels, label_col, settings.max_labelled)
    examples = _build_weighted_examples(docs, labels, settings.copies)
    counts = _token_counts(examples)
    scan_udf = _make_scan_udf(
        docs.sparkSession, _build_lexicon(counts.filter("NOT withheld"), settings)
    )
    holdout = examples.filter("withheld AND is_original").groupBy("doc_id", "label")
    holdout = holdout.agg(F.min("text").alias("text"))
    holdout = as_work_table(holdout.select("label", scan_udf("text").alias("scan")))

    null_model = _fit_null_model(holdout.filter("label = 0").select("scan.*"), settings)
    evidence = null_model.evidence(null_model.surprises(col("scan")))
    rows = np.array(sorted(holdout.select(evidence, "label").collect())).reshape(-1, 2)
    calibrator = labelled.fit_logistic(rows[:, :1], rows[:, 1], _DEFAULT_SCALE)
    # Zero evidence must score at most 0.5, and more evidence must never lower the score.
    calibrator = labelled.LogisticModel(
        min(calibrator.intercept, 0.0), (max(calibrator.slopes[0], 0.0),)
    )
    return ToxicityModel(_build_lexicon(counts, settings), null_model, calibrator)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_passages`` to every row of ``docs``.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``surprise``
    (negative log p-value). Rows are scored independently on their full text, without a shuffle, so
    nulls in other columns and duplicate rows do not affect the result. Null and empty texts get
    the lowest score. Existing columns with either output name are overwritten, and empty input
    produces empty output.
    """
    scan = _make_scan_udf(docs.sparkSession, model.lexicon)(text_or_empty())

    def build_output_columns(scan_result: Column) -> dict[str, Column]:
        segments = model.chance.surprises(scan_result)
        logit = model.scale.logit([model.chance.evidence(segments)])
        return {
            "toxicity": labelled.sigmoid(logit),
            "toxic_passages": model.chance.passages(segments),
        }

    return with_derived(docs, scan, build_output_columns)


class _Segment(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    last_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, sum)`` for every maximal-scoring segment (Ruzzo-Tompa)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    segments: list[_Segment] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = float(prefix_sums[i])
        total_after = float(prefix_sums[i + 1])
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.total_before < total_before:
                if prev.total_after >= total_after:
                    break
                start = prev.start
                total_before = prev.total_before
                del segments[prev_idx:]
            prev_idx = prev.last_lower
        segments.append(_Segment(start, i + 1, total_before, total_after, prev_idx))
    return [(s.start, s.stop, s.total_after - s.total_before) for s in segments]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace all but letters, combining marks and digits with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]", " ")


def _build_weighted_examples(
    docs: DataFrame, labels: DataFrame, dedup_settings: NearDedupSettings
) -> DataFrame:
    """Return labelled texts with a ``weight`` that sums to 1 per near-duplicate group and label.

    Without weighting, every rare word in a heavily duplicated toxic text would look toxic. A group
    is held out for calibration as a whole (``withheld``), where only ``is_original`` rows are used.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(labels, "doc_id")
    texts = as_work_table(texts)
    components = group_near_duplicates(texts, dedup_settings).join(labels, "doc_id")
    # The weights are safe to broadcast: one row per labelled document, and the labels are capped.
    component_window = Window.partitionBy("component_id", "label")
    weights = components.groupBy("doc_id", "component_id", "label").count()
    weights = weights.select(
        "doc_id",
        (1 / F.sum("count").over(component_window)).alias("weight"),
        (col("doc_id") == F.min("doc_id").over(component_window)).alias("is_original"),
        labelled.is_calibration_row("component_id").alias("withheld"),
    )
    return texts.join(broadcast(as_work_table(weights)), "doc_id")


def _token_counts(examples: DataFrame) -> DataFrame:
    """Compute the weighted ``toxic`` and ``clean`` document frequencies of each ``term``."""
    normalized_text = make_text_udf(_normalize_texts, "STRING")("text")
    tokens = array_distinct(array_remove(split(normalized_text, " "), ""))
    terms = examples.select(
        "label", "withheld", "weight", explode(tokens).alias("term")
    )
    return as_work_table(
        terms.groupBy("term", "withheld").agg(
            expr("sum(weight * label) AS toxic"),
            expr("sum(weight * (1 - label)) AS clean"),
        )
    )


def _build_lexicon(counts: DataFrame, settings: ToxicitySettings) -> Lexicon:
    toxic, clean = col("toxic"), col("clean")
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    totals = counts.agg(*sums).first()
    if not (totals.toxic and totals.clean):
        return Lexicon({}, -_MIN_DRIFT, settings.stem_chars, settings.ambiguous_odds)

    base_rate = totals.toxic / (totals.toxic + totals.clean)
    log_odds = log(labelled.smoothed_odds(toxic, clean, base_rate, settings.prior))
    # Likelihood-ratio statistic: like a squared z-score, but valid for small counts (Dunning, 1993).
    deviance = 2 * sum(
        zeroifnull(count * log(count / ((toxic + clean) * expected)))
        for count, expected in [(toxic, base_rate), (clean, 1 - base_rate)]
    )

    def select_significant_terms(term_counts: DataFrame) -> DataFrame:
        pooled = term_counts.groupBy("term").agg(*sums).withColumn("log_odds", log_odds)
        is_significant = (F.abs(log_odds) >= settings.min_log_odds) & (
            deviance >= settings.min_z**2
        )
        return pooled.filter(is_significant)

    tokens = select_significant_terms(counts).toArrow()
    selected_tokens = broadcast(
        counts.sparkSession.createDataFrame(tokens.select(["term"]))
    )
    rare = counts.join(selected_tokens, "term", "anti").filter(
        length("term") > settings.stem_chars
    )
    stem = concat(substring("term", 1, settings.stem_chars), lit("-"))
    terms = (
        tokens.to_pylist()
        + select_significant_terms(rare.withColumn("term", stem)).collect()
    )

    def log_background_rate(label: str) -> float:
        return math.log(1 - sum(tokens[label].to_pylist()) / (totals[label] + 1))

    background = min(
        log_background_rate("toxic") - log_background_rate("clean"), -_MIN_DRIFT
    )
    scores = {term["term"]: term["log_odds"] for term in terms}
    return Lexicon(scores, background, settings.stem_chars, settings.ambiguous_odds)


def _fit_null_model(clean_scans: DataFrame, settings: ToxicitySettings) -> NullModel:
    """Fit an exponential tail to the excess of clean-text segment scores over ``min_log_odds``.

    The median is robust to a few mislabelled texts. The decay is capped at 1, its value for exact
    log-odds. Damped repeats that score below the threshold are excluded from the tail.
    """
    threshold = settings.min_log_odds
    n_tokens = clean_scans.agg(F.sum("n_tokens")).first()[0] or 0
    scores = clean_scans.select(explode("segments.score").alias("score"))
    tail = scores.filter(col("score") >= threshold)
    n_segments, median = tail.agg(F.count("*"), F.median("score")).first()
    decay = math.log(2) / max((median or 0.0) - threshold, math.log(2))
    log_rate = math.log((n_segments + 1) / (n_tokens + 1)) + decay * threshold
    return NullModel(log_rate, decay, settings.significance)


class _Scanner:
    def __init__(self, *lexicon) -> None:
        log_odds, self._background, self._stem_chars, self._ambiguous_odds = lexicon
        self._terms = pa.array(list(log_odds), pa.string())
        self._scores = np.array([*log_odds.values(), self._background])

    def scan(self, texts: pa.Array) -> pa.Array:
        texts = _normalize_texts(texts)
        tokens = split_words(texts)
        scores = self._scores_of(tokens.vocabulary)[tokens.codes]
        toxic_indices = np.flatnonzero(scores > 0)
        damping = self._ambiguous_odds * np.exp(-scores[toxic_indices])
        scores[toxic_indices] *= self._occurrences(tokens, toxic_indices) ** -damping
        scans = []
        for text, (start, stop) in zip(texts, pairwise(tokens.offsets.tolist())):
            segments = find_maximal_segments(scores[start:stop])
            if segments:
                spans = [match.span() for match in re.finditer("[^ ]+", text.as_py())]
                segments = [
                    (spans[a][0], spans[b - 1][1], score) for a, b, score in segments
                ]
            scans.append((stop - start, segments))
        segment_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
        )
        return pa.array(
            scans,
            pa.struct({"n_tokens": pa.int64(), "segments": pa.list_(segment_type)}),
        )

    def _occurrences(self, tokens: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
        """Return the token's running count within its text at each of the ascending ``indices``."""
        text_ids = np.searchsorted(tokens.offsets, indices, side="right")
        keys = text_ids * len(tokens.vocabulary) + tokens.codes[indices]
        order = np.argsort(keys, kind="stable")
        counts = np.empty(len(indices))
        counts[order] = np.arange(1, len(indices) + 1) - np.searchsorted(
            keys[order], keys[order]
        )
        return counts

    def _scores_of(self, tokens: pa.Array) -> np.ndarray:
        stems = pc.utf8_slice_codeunits(tokens, 0, self._stem_chars)
        stem_indices = pc.index_in(
            pc.binary_join_element_wise(stems, "-", ""), self._terms
        )
        stem_indices = pc.if_else(pc.equal(stems, tokens), None, stem_indices)
        term_indices = pc.coalesce(pc.index_in(tokens, self._terms), stem_indices)
        return self._scores[term_indices.fill_null(-1).to_numpy()]


def _make_scan_udf(spark: SparkSession, lexicon: Lexicon) -> Callable[..., Column]:
    """Build a UDF that returns a text's token count and maximal segments."""
    scanner = WorkerCache(spark, _Scanner, *lexicon)
    return make_text_udf(lambda texts: scanner.get().scan(texts), _SCAN_SCHEMA)
