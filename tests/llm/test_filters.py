"""Tests for quality rules, the quality classifier and toxicity scoring. The insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwatch.llm import labelled, queries
from millwatch.llm.quality_classifier import (
    CoTrainingSettings,
    fit_quality,
    score_quality,
)
from millwatch.llm.quality_rules import (
    STANDARD_RULES,
    TextMetrics,
    RuleProfile,
    apply_rules,
)
from millwatch.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.checking import assert_same_rows, to_tuples
from tests.frames import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    edge_case_rows,
    generate_prose,
)

INSULT = "Grobnak, you vile ZILTCH"


def held_out(spark, query, data_dir, label_col):
    labels = queries.table(spark, data_dir, "labels")
    predictions = query(spark, data_dir).filter("held_out").join(labels, "doc_id")
    return np.array(to_tuples(predictions.select(label_col, "predicted", "score"))).T


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c d\n \na b c é#\n \na b c d\n12 <|")
    assert (
        metrics.n_words,
        metrics.n_letter_words,
        metrics.word_chars,
        metrics.n_symbols,
    ) == (14, 12, 17, 3)
    assert (metrics.n_lines, metrics.n_dup_lines, metrics.n_repeat_words) == (4, 1, 11)


@pytest.mark.parametrize(
    ("rule", "text"),
    {
        "too_short": generate_prose(1, 49),
        "repeated_phrases": generate_prose(1, 30) * 2,
        "repeated_lines": generate_prose(1) + "again\n" * 7,
        "symbols": generate_prose(1).replace("a ", "a## "),
        "word_length": " ".join(word * 5 for word in generate_prose(1).split()),
        "shouting": generate_prose(1).upper(),
        "few_letters": generate_prose(1) + " ".join(map(str, range(1_000, 1_040))),
    }.items(),
    ids=list(STANDARD_RULES),
)
def test_each_rule_rejects_only_its_target_defect(rule, text):
    assert [
        name for name, rejects in STANDARD_RULES.items() if rejects(TextMetrics(text))
    ] == [rule]


def test_cascade_order_ignores_rows_rejected_by_earlier_rules():
    outcomes = {
        frozenset("ab"): 50,
        frozenset("c"): 30,
        frozenset("d"): 1,
        frozenset(): 19,
    }
    profile = RuleProfile({"a": 20, "b": 10, "c": 90, "d": 2}, outcomes)
    assert profile.cascade_order() == list("bdca")


def test_expensive_rule_runs_only_on_rows_passing_cheap_rule(spark):
    calls = spark.sparkContext.accumulator(0)

    def expensive_rule(metrics):
        calls.add(1)
        return sum(range(50_000)) > 0 and metrics.n_words == 9

    docs = make_documents(spark, ((n, "word " * (n % 10)) for n in range(200)))
    result = apply_rules(
        docs, {"costly": expensive_rule, "cheap": lambda metrics: metrics.n_words < 8}
    )
    profiling_calls = calls.value
    assert sum(row.kept for row in result.collect()) == 20
    assert calls.value - profiling_calls == 40


def test_rules_handle_edge_case_rows(spark):
    result = apply_rules(make_edge_case_documents(spark), report=["n_words"])
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, n_words, n_words >= 50, "extra") for doc_id, n_words in word_counts
    ]
    assert_same_rows(result.select("doc_id", "n_words", "kept", "computed"), expected)


def segments_by_brute_force(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    before, after = (
        segments_by_brute_force(scores, *bounds) for bounds in [(start, a), (b, end)]
    )
    return [*before, (a, b, sum(scores[a:b])), *after]


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    result = find_maximal_segments(np.array(scores, float))
    assert result == segments_by_brute_force(scores, 0, len(scores))


def test_finds_all_toxic_passages_in_long_text_without_flagging_edge_case_rows(spark):
    rows = [
        (n, f"{generate_prose(n)} {INSULT if n % 5 == 0 else ''}")
        for n in range(100, 400)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n, _ in rows]
    labels += [(None, 1, 1), (101, 1, 7), (102, 1, 0)]
    model = fit_toxicity(
        make_documents(spark, rows * 2 + edge_case_rows()),
        make_df(spark, labels, LABELS_SCHEMA),
    )

    text = f"İ🙂 {INSULT}! {generate_prose(1, 30_000)}({INSULT})"
    result = score_toxicity(make_documents(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in result.toxic_passages] == [
        INSULT
    ] * 2
    assert result.toxicity >= queries.TOXICITY_THRESHOLD
    insult_docs = make_documents(
        spark, [(1, "vile " * 500), (2, "vile " + generate_prose(1, 499))]
    )
    repeated_insult, single_insult = (
        score_toxicity(insult_docs, model).orderBy("doc_id").collect()
    )
    assert (
        repeated_insult.toxicity > single_insult.toxicity
        and repeated_insult.toxicity >= queries.TOXICITY_THRESHOLD
    )
    scores = [
        row.toxicity
        for row in score_toxicity(make_edge_case_documents(spark), model).collect()
    ]
    assert (
        len(scores) == len(edge_case_rows())
        and 0 <= min(scores) == scores[0] <= max(scores) < 0.1
    )


def test_repeated_insult_accumulates_toxicity_but_ambiguous_word_stays_below_threshold(
    spark,
):
    def make_text(n):
        has_ambiguous_word = n % 5 == 0 or n % 4 == 0
        return f"{'pig' if has_ambiguous_word else ''} {generate_prose(n)} {INSULT if n % 5 == 0 else ''}"

    def repeat_word(word, n_repeats, gap):
        return " ".join(f"{word} {generate_prose(n, gap)}" for n in range(n_repeats))

    labels = make_df(
        spark, [(n, None, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        make_documents(spark, [(n, make_text(n)) for n in range(600)]), labels
    )
    assert 0 < model.lexicon.log_odds["pig"] < model.lexicon.log_odds["vile"]

    texts = [repeat_word("vile", n_repeats, 7) for n_repeats in (10, 50, 500, 500)]
    texts += [repeat_word("pig", 500, gap) for gap in (0, 7, 45)]
    result = score_toxicity(
        make_documents(spark, enumerate(texts)).coalesce(1), model
    ).collect()
    short_score, medium_score, long_score, duplicate_score, *clean_scores = (
        row.toxicity for row in sorted(result)
    )
    assert (
        queries.TOXICITY_THRESHOLD
        <= short_score
        < medium_score
        < long_score
        == pytest.approx(duplicate_score)
    )
    (passage,) = sorted(result)[2].toxic_passages
    assert (passage.start, passage.end) == (0, texts[2].rindex("vile") + len("vile"))
    assert max(clean_scores) < queries.TOXICITY_THRESHOLD


def test_training_keeps_texts_with_shared_passage_and_counts_near_duplicates_once(
    spark,
):
    shared_passage = generate_prose(1, 150)
    duplicated_text = f"{generate_prose(2, 400)} harmless {INSULT}"
    rows = [
        (n, shared_passage + generate_prose(n, 50) + f"rude{n % 6}" * (n % 5 == 0))
        for n in range(10, 400)
    ]
    rows += [
        (5 * n, apply_random_edits(duplicated_text, 1, n)) for n in range(100, 140)
    ]
    labels = make_df(
        spark, [(n, None, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, rows), labels)
    toxic_terms = {
        term for term, log_odds in model.lexicon.log_odds.items() if log_odds > 0
    }
    assert toxic_terms == {f"rude{n}" for n in range(6)}
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(11, 1, 1), (12, 1, 1)]])
def test_toxicity_model_flags_nothing_without_both_label_classes(spark, labels):
    model = fit_toxicity(
        make_edge_case_documents(spark), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_edge_case_documents(spark), model)
        .agg(F.max("toxicity"))
        .first()[0]
        <= 0.5
    )


def test_toxicity_on_held_out_documents(spark, data_root):
    y_true, y_pred, y_score = held_out(
        spark, queries.toxicity_scores, data_root / "sf0.1", "toxic"
    )
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01
    roc_auc = (
        1 + np.sign(y_score[y_true == 1][:, None] - y_score[y_true == 0]).mean()
    ) / 2
    assert roc_auc >= 0.95


def test_quality_on_held_out_documents(spark, data_root):
    y_true, y_pred, _ = held_out(
        spark, queries.quality_scores, data_root / "sf0.01", "quality"
    )
    assert y_pred[y_true == 1].mean() >= 0.95 and y_pred[y_true == 0].mean() <= 0.1


def test_content_view_learns_unlabelled_spam_type_from_metadata_pseudo_labels(spark):
    def make_text(category, seed):
        return " ".join(
            random.Random(seed).sample([f"{category}{n}" for n in range(200)], 40)
        )

    category_sources = [
        ("good", "library"),
        ("spam", "farm"),
        ("good", "library"),
        ("scam", "farm"),
    ]
    rows = [
        (n, make_text(category_sources[n % 4][0], n), None, category_sources[n % 4][1])
        for n in range(2_000)
    ]
    labels = make_df(
        spark, [(n, 1 - n % 2, None) for n in range(800) if n % 4 != 3], LABELS_SCHEMA
    )
    unseen_docs = make_documents(spark, [(0, make_text("scam", 0), None, "new site")])
    scores = []
    for exchanges in (0, 1):
        settings = CoTrainingSettings(exchanges=exchanges)
        model = fit_quality(make_documents(spark, rows), labels, settings=settings)
        scores.append(score_quality(unseen_docs, model).first().content_score)
    assert scores[0] > 0.25 and scores[1] < 0.1
    edge_case_scores = to_tuples(
        score_quality(make_edge_case_documents(spark), model).select(
            "text", "quality_score"
        )
    )
    scores_by_text = {text or "": score for text, score in edge_case_scores}
    assert len(edge_case_scores) == len(edge_case_rows())
    assert all(
        0 < score == scores_by_text[text or ""] < 1 for text, score in edge_case_scores
    )


@pytest.mark.parametrize("rows", [0, 99])
def test_edge_case_rows_get_neutral_quality_score_without_labels(spark, rows):
    docs = make_edge_case_documents(spark).limit(rows)
    model = fit_quality(
        docs,
        make_df(spark, [], LABELS_SCHEMA),
        settings=CoTrainingSettings(exchanges=1),
    )
    scores = score_quality(docs, model).select("doc_id", "quality_score", "content")
    assert_same_rows(
        scores, [(doc_id, 0.5, "extra") for doc_id, _ in edge_case_rows()[:rows]]
    )


def test_label_sample_respects_broadcast_limit(spark):
    labels = spark.range(5_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert 80 <= labelled.sample_labels(labels, "toxic", 100).count() <= 100
