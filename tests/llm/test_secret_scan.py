"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, when

from millwatch.llm import queries
from millwatch.llm.secret_scan import (
    COMMON_WORDS,
    NOVEL,
    NoveltyScorer,
    find_secrets,
    collect_identifier_words,
    redact_secrets,
    scan_secrets,
)
from tests.brute_force import records
from tests.checking import assert_same_rows, to_tuples
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

NOVELTY_METER = NoveltyScorer([], 400)
FAKE_SECRET = "q7ZfT2xKw9LmB4vRs8NcY1pH"
TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "0A1B2C3D",
    "0a1b2c3d4e5f",
    *"=: \"'é🙂x",
]


def match_known_patterns(text, part=2):
    assign_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(part), "assign")
        for m in re.finditer(assign_re, text, re.A | re.I)
        if m[2][5:]
    ]
    spans += [
        (*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m[0][19:]
    ]
    spans += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if m[0][23:]]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def find_novel_secrets(text):
    return [
        text[start:end]
        for kind, start, end, _ in find_secrets(text, NOVELTY_METER)
        if kind == NOVEL
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_detects_known_patterns_regardless_of_novelty(text):
    assert [
        span[:3] for span in find_secrets(text, NOVELTY_METER) if span[0] != NOVEL
    ] == match_known_patterns(text)


@pytest.mark.parametrize(
    "place",
    [
        "🙂 Authorization: Bearer {}",
        '{{"signingKeyValue": "{}"}}',
        "postgres://app:{}@db.example/main",
        "deploy --access-token {} --force",
        "The passphrase is {}.",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ],
)
def test_flags_random_strings_but_not_placeholders_in_sensitive_contexts(place):
    assert find_novel_secrets(place.format(FAKE_SECRET)) == [FAKE_SECRET]
    assert find_novel_secrets(place.format("yourProductionSecretHere")) == []
    assert find_novel_secrets(place.format("x" * 30)) == []


def test_detection_requires_sensitive_context_and_is_unaffected_by_repeats():
    assert find_novel_secrets(f"request {FAKE_SECRET} done") == []
    assert find_novel_secrets(
        f"{FAKE_SECRET} auth={FAKE_SECRET}\nauth={FAKE_SECRET}"
    ) == [FAKE_SECRET, FAKE_SECRET]


def test_ignores_identifiers_defined_in_surrounding_code():
    line = "auth = Zq9xKv_Wj4Bp7.Xy2Qz"
    assert find_novel_secrets(line) == ["Zq9xKv_Wj4Bp7.Xy2Qz"]
    assert (
        find_novel_secrets(f"class Zq9xKv_Wj4Bp7:\n    self.Xy2Qz = load()\n{line}")
        == []
    )


def test_distinguishes_random_keys_from_unseen_identifiers():
    rng = random.Random(5)
    alphabets = [string.ascii_letters + string.digits, "0123456789abcdef"]
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randint(16, 64)))
        for n in range(300)
    ]
    identifiers = [
        rng.choice("_.-").join(rng.sample(COMMON_WORDS, 3)) for _ in range(300)
    ]
    true_positives, false_positives = (
        sum(len(find_novel_secrets(f"auth = {s}")) for s in samples)
        for samples in (keys, identifiers)
    )
    assert true_positives >= 297 and false_positives <= 3


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789abcdef"]
)
def test_detects_short_keys_regardless_of_surrounding_text(alphabet):
    rng = random.Random(6)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(12, 16))) for _ in range(200)]
    texts = (
        f"{generate_prose(n, 70)} auth = '{key}' {generate_prose(-n, 70)}"
        for n, key in enumerate(keys)
    )
    assert sum(len(find_novel_secrets(text)) for text in texts) >= 197


@pytest.mark.parametrize(
    "filler", ["-" * 20, "*" * 20, "0" * 12, "00000000-0000-0000", "ab" * 9]
)
def test_ignores_masked_or_placeholder_values(filler):
    assert find_novel_secrets(f"auth = '{filler}'") == []


def test_ignores_function_calls_but_flags_keys_followed_by_parentheses():
    assert find_novel_secrets("cache_key = zq7.xKw9_LmB4v(path)") == []
    assert find_novel_secrets("cache_key = 'zq7.xKw9_LmB4v(path)'") == [
        "zq7.xKw9_LmB4v"
    ]
    assert find_novel_secrets(f"auth={FAKE_SECRET}(expired)") == [FAKE_SECRET]


def test_corpus_vocabulary_includes_identifiers_and_excludes_secrets(spark):
    identifier = "XKCDQZWV_JQPFZXKB"
    rows = [
        (n, f"{identifier.lower()}() auth={FAKE_SECRET} auth=mnbvcxzqwertyp")
        for n in range(20)
    ]
    docs = make_documents(spark, [*rows, (99, f"auth={identifier}")])
    assert collect_identifier_words(docs) == ["auth", "jqpfzxkb", "xkcdqzwv"]
    for words, last_doc_count in [([], 1), (None, 0)]:
        counts = dict(
            to_tuples(scan_secrets(docs, words).select("doc_id", size("secrets")))
        )
        assert counts == dict.fromkeys(range(20), 2) | {99: last_doc_count}


def test_scans_and_redacts_edge_case_and_long_documents(spark):
    long_text = f"{generate_prose(1, 60_000)}🙂 token = '{'0a1b2c3d' * 4}' and Bearer {FAKE_SECRET}."
    docs = with_clashing_columns(
        make_documents(spark, [*edge_case_rows(), (20, long_text)])
    )
    scanned = scan_secrets(docs.withColumn("secrets", lit("extra")))
    expected_text = (
        f"{generate_prose(1, 60_000)}🙂 token = '[SECRET]' and Bearer [SECRET]."
    )
    assert_same_rows(
        scanned.select(
            "doc_id", redact_secrets(col("text"), col("secrets")), "secrets.kind"
        ),
        [
            *((*row, []) for row in edge_case_rows()),
            (20, expected_text, ["assign", "hex", NOVEL]),
        ],
    )
    assert scan_secrets(docs.limit(0)).collect() == []


def test_redacts_unflagged_occurrences_of_keys_but_not_of_ordinary_words(spark):
    template = "🙂 GET /v1/{0}/all\napi_key = '{0}'\npassword = production_server, production_server"
    scanned = scan_secrets(
        make_documents(spark, [(1, template.format(FAKE_SECRET))]), words=[]
    )
    text, secrets = col("text"), col("secrets")
    result = scanned.select(
        redact_secrets(text, secrets), redact_secrets(text, when(lit(False), secrets))
    )
    expected_text = template.format("[SECRET]").replace(
        "= production_server", "= [SECRET]"
    )
    assert to_tuples(result) == [(expected_text, template.format(FAKE_SECRET))]


def test_secret_spans_match_known_patterns_on_sample_corpus(spark, data_root):
    rows_by_id = {
        row.doc_id: row
        for row in queries.secret_spans(spark, data_root / "sf0.01").collect()
    }
    for doc in records(data_root / "sf0.01", "documents"):
        row, matches = rows_by_id.pop(doc.doc_id), match_known_patterns(
            doc.text, part=0
        )
        expected = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        kinds = [kind for kind, *_ in matches]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span and NOVEL not in span
        ] == expected
        assert row.n_novel == row.n_assign
    assert not rows_by_id


def test_assignment_spans_start_at_the_variable_name(spark, tmp_path):
    texts = [
        f"🙂 Token = '{'0' * 24}'",
        f"{'0' * 23}api_key=AKIA{'A' * 16}",
        "token=short",
        None,
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 1, 1, "hex:0:24,assign:23:51,access:31:51"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    assert_same_rows(
        queries.secret_spans(spark, tmp_path).drop("n_novel"),
        [
            (*counts, sha256(spans.encode()).hexdigest(), spans)
            for *counts, spans in expected
        ],
    )
