"""Check the corpus queries against pure Python reference implementations on synthetic text."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from millwatch.llm import labelled, quality_classifier, queries
from millwatch.llm.frames import text_or_empty
from millwatch.plans.dataset import table_path
from tests.awkward import make_arrow_table
from tests.checking import assert_same_rows, to_tuples
from tests.llm.brute_force import digest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    apply_random_edits,
    generate_prose,
)
from tests.llm.test_filters import INSULT, segments_by_brute_force

EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    generate_prose(1, 9_000),
    "a b c " * 30,
    "x\n \nx\n \nx ",
    "a b",
    "a  b",
]
EDGE_CASES += [
    apply_random_edits(generate_prose(2), n_edits, seed)
    for n_edits in (0, 1, 2, 3)
    for seed in range(3)
]
EDGE_CASES += [text and text.upper() for text in EDGE_CASES]
EDGE_CASES += [
    f"{generate_prose(n, 5)}\n Shared line \r\n{'Rarer' * (n < 4)}\nend{n}"
    for n in range(9)
]
# From this ID on, every fifth text is toxic, every third is low quality, and most are labelled.
FIRST_PLAIN_ID = 100
PLAIN_TEXTS = {
    n: (generate_prose(n) if n % 3 else generate_prose(n).replace("a ", "a## "))
    + INSULT * (n % 5 == 0)
    for n in range(FIRST_PLAIN_ID, 500)
}
TEXTS = {n: text or "" for n, text in enumerate(EDGE_CASES)} | PLAIN_TEXTS


def source_of(doc_id):
    if doc_id < FIRST_PLAIN_ID:
        return f"site{doc_id % 7}" if doc_id % 5 else None
    return "library" if doc_id % 3 else "farm"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lowercase_ascii(text):
    return text.encode().lower().decode()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("definitions")
    docs = [
        (n, text, None, source_of(n))
        for n, text in [*enumerate(EDGE_CASES), *PLAIN_TEXTS.items()]
    ]
    labels = [(n, int(n % 3 > 0), int(n % 5 == 0)) for n in PLAIN_TEXTS]
    for name, rows, schema in [
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ]:
        pq.write_table(make_arrow_table(rows, schema), table_path(path, name))
    return str(path)


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a module function, recording each call's arguments and result."""

    def spy_on(module, name):
        calls, original = [], getattr(module, name)

        def record_call(*args):
            calls.append((args, original(*args)))
            return calls[-1][1]

        monkeypatch.setattr(module, name, record_call)
        return calls

    return spy_on


def test_exact_copies(spark, folder):
    expected = []
    for doc_id, text in TEXTS.items():
        matching_ids = [
            other_id
            for other_id in TEXTS
            if lowercase_ascii(TEXTS[other_id]) == lowercase_ascii(text)
        ]
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest(lowercase_ascii(text)),
            )
        )
    assert_same_rows(queries.exact_copies(spark, folder), expected)


def test_rule_verdicts(spark, folder):
    rows_by_id = {
        row.doc_id: row for row in queries.rule_verdicts(spark, folder).collect()
    }
    for doc_id, text in TEXTS.items():
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text)
        fails_rules = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            len(repeated_positions),
            fails_rules,
        )
        assert rows_by_id[doc_id].kept == (
            not (fails_rules or text.isupper() or 10 * n_symbols > len(words))
        )


def test_near_copies(spark, folder):
    doc_shingles, component_ids = {}, {doc_id: doc_id for doc_id in TEXTS}
    for doc_id, text in TEXTS.items():
        words = words_of(lowercase_ascii(text))
        doc_shingles[doc_id] = {
            tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))
        } - {()}
    for a, b in combinations(TEXTS, 2):
        if (
            n_shared := len(doc_shingles[a] & doc_shingles[b])
        ) and 100 * n_shared >= 80 * len(doc_shingles[a] | doc_shingles[b]):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                n: low if component_id == high else component_id
                for n, component_id in component_ids.items()
            }
    expected = [
        (n, len(doc_shingles[n]), component_id, n == component_id)
        for n, component_id in component_ids.items()
    ]
    assert_same_rows(queries.near_copies(spark, folder), expected)


def test_texts_without_boilerplate(spark, folder):
    sites_by_line, expected = defaultdict(set), []
    for doc_id, text in TEXTS.items():
        for line in filter(words_of, text.split("\n")):
            sites_by_line[line.encode().strip()].add(source_of(doc_id))
    for doc_id, text in TEXTS.items():
        retained_lines = [
            line
            for line in text.split("\n")
            if len(sites_by_line[line.encode().strip()]) < 5
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert sum(row[2] for row in expected) == 9
    assert_same_rows(queries.texts_without_boilerplate(spark, folder), expected)


def test_toxicity_scores(spark, folder, calls_of):
    fit_calls = calls_of(queries, "fit_toxicity")
    result = queries.toxicity_scores(spark, folder).collect()
    ((_, (lexicon, null_model, calibration)),) = fit_calls
    tokens = {
        n: regex.findall(r"[\pL\pM\pN]+", text.lower()) for n, text in TEXTS.items()
    }
    clean_counts, toxic_counts = counts = Counter(), Counter()
    for row in result:
        if row.doc_id in PLAIN_TEXTS and not row.held_out:
            counts[row.doc_id % 5 == 0].update(set(tokens[row.doc_id]))
    toxic_fraction = toxic_counts.total() / (
        toxic_counts.total() + clean_counts.total()
    )
    odds = {
        t: (toxic_counts[t] / toxic_fraction + 2) / 2
        for t in ("grobnak", "you", "vile", "ziltch")
    }
    assert lexicon.log_odds == pytest.approx(
        {t: math.log(value) for t, value in odds.items()}
    )

    for row in result:
        doc_tokens = tokens[row.doc_id]
        scores = [
            lexicon.log_odds.get(token, lexicon.background)
            for token in doc_tokens[-10:]
        ]
        evidence = 0.0
        for *_, segment_score in segments_by_brute_force(scores, 0, len(scores)):
            e_value = len(doc_tokens) * math.exp(
                null_model.log_rate - null_model.decay * segment_score
            )
            evidence -= math.log(-math.expm1(-e_value))
        logit = calibration.intercept + calibration.slopes[0] * math.log1p(evidence)
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
        assert row.predicted == (INSULT in TEXTS[row.doc_id])


def test_quality_scores(spark, folder, calls_of):
    fit_calls = calls_of(queries, "fit_quality")
    exchange_calls = calls_of(quality_classifier, "_with_exchanged_labels")
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    (((docs, _), model),), ((_, previous_model, min_confidence), _) = (
        fit_calls,
        exchange_calls[-1],
    )

    # The final content view counts words using true labels and confident metadata-view pseudo-labels.
    scored = quality_classifier.score_quality(docs, previous_model)
    scored = scored.select(
        "doc_id", "metadata_score", labelled.is_calibration_row(text_or_empty())
    )
    counts, n_pseudo_labels = np.zeros((2, 2**16)), 0
    for doc_id, metadata_score, is_calibration in to_tuples(scored):
        if doc_id in PLAIN_TEXTS and not rows_by_id[doc_id].held_out:
            label = None if is_calibration else doc_id % 3 > 0
        else:
            label = (
                metadata_score > 0.5
                if max(metadata_score, 1 - metadata_score) >= min_confidence
                else None
            )
            n_pseudo_labels += label is not None
        words = words_of("".join(character.lower()[0] for character in TEXTS[doc_id]))
        feature_indices = {
            xxhash.xxh3_64_intdigest(word.encode()) % 2**16 for word in words
        }
        if label is not None:
            counts[int(label), list(feature_indices)] += 1
    (negative_counts, positive_counts), positive_fraction = counts, (
        counts[1].sum() + 1
    ) / (counts.sum() + 2)
    expected = np.log(
        (positive_counts / positive_fraction + 10)
        / (negative_counts / (1 - positive_fraction) + 10)
    )
    assert n_pseudo_labels > 50 and np.allclose(model.log_odds["content"][0], expected)

    for doc_id, row in rows_by_id.items():
        logits = [
            math.log(p / (1 - p)) for p in (row.content_score, row.metadata_score)
        ]
        blended_logit = model.blend.intercept + np.dot(model.blend.slopes, logits)
        assert row.score == pytest.approx(1 / (1 + math.exp(-blended_logit)))
        assert doc_id < FIRST_PLAIN_ID or row.kept == (doc_id % 3 > 0)
