"""Tests for chat formatting, using synthetic conversations."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from millwatch.llm import chat_markup, queries
from millwatch.llm.chat import ChunkableTemplate, format_conversations, locate_turns
from tests.checking import assert_same_rows
from tests.frames import make_df
from tests.llm.corpora import generate_prose, with_clashing_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CONVERSATION = [
    ("user", "hi"),
    ("assistant", "<think>hm</think>x"),
    ("user", " hi "),
    ("assistant", "y"),
]

adversarial_texts = st.lists(
    st.sampled_from([*"<|\\\n%x", "<|im_start|>", "<|im_end|>"])
).map("".join)


def with_preamble(turns):
    return f"<s>for {turns[0][0]}: " + "".join(
        f"[{role}]{text.strip()}[/]" for role, text in turns
    )


def forgetting_thoughts(turns):
    *history, last = turns
    return with_preamble(
        [*((role, text.rpartition("</think>")[2]) for role, text in history), last]
    )


def numbering(turns):
    return "".join(
        f"Round {n}, {role}: {text}\n" for n, (role, text) in enumerate(turns)
    )


def extract_span_texts(text, spans):
    return [text[span.text_start : span.text_end] for span in spans]


@given(
    st.lists(st.tuples(adversarial_texts, adversarial_texts), min_size=1, max_size=4)
)
def test_text_and_role_cannot_inject_turns(turns):
    text, spans, rewrites_history = locate_turns(chat_markup.render, turns)
    assert text.count(chat_markup.START) == text.count(chat_markup.END) == len(turns)
    assert chat_markup.parse(text) == turns and not rewrites_history
    assert [
        chat_markup.parse(text[span.start : span.end])[0] for span in spans
    ] == turns
    assert list(map(chat_markup.unescape, extract_span_texts(text, spans))) == [
        content for _, content in turns
    ]


def test_locates_spans_in_black_box_template():
    text, spans, rewrites_history = locate_turns(with_preamble, CONVERSATION)
    assert (
        extract_span_texts(text, spans) == ["hi", "<think>hm</think>x", "hi", "y"]
        and not rewrites_history
    )
    assert text[spans[2].start : spans[2].end] == "[user]hi[/]"


def test_history_rewriting_template_is_flagged_and_masked_correctly():
    text, spans, rewrites_history = locate_turns(forgetting_thoughts, CONVERSATION)
    assert (
        extract_span_texts(text, spans) == ["hi", "x", "hi", "y"] and rewrites_history
    )
    text, spans, rewrites_history = locate_turns(
        lambda turns: chat_markup.render(turns[-2:]), CONVERSATION
    )
    assert extract_span_texts(text, spans) == ["", "", " hi ", "y"] and rewrites_history


def test_split_conversation_parts_concatenate_to_full_rendering(spark):
    messages = [
        ("system", "rules"),
        *((("user", "assistant")[n % 2], f"t{n}") for n in range(40)),
    ]
    rows = [
        (conv_id, n**3, *turn)
        for conv_id in (None, 1)
        for n, turn in enumerate(messages)
    ]
    turns = make_df(spark, [*reversed(rows), (2, 0, "user", "short")], TURNS_SCHEMA)
    formatted = format_conversations(
        turns, ChunkableTemplate(with_preamble, 2), part_turns=8
    ).collect()
    assert [row.is_split for row in formatted if row.conv_id == 2] == [False]
    for conv_id in (None, 1):
        parts = sorted(
            (row for row in formatted if row.conv_id == conv_id),
            key=lambda row: row.part,
        )
        assert [len(part.spans) for part in parts] == [8, 8, 8, 8, 8, 1]
        assert "".join(part.text for part in parts) == with_preamble(messages)
        loss_texts = (
            extract_span_texts(part.text, [s for s in part.spans if s.has_loss])
            for part in parts
        )
        assert sum(loss_texts, []) == [
            text for role, text in messages if role == "assistant"
        ]


@pytest.mark.parametrize("template", [numbering, forgetting_thoughts])
def test_non_chunkable_template_receives_full_prefixes_of_long_conversations(
    spark, template
):
    messages = [
        (("user", "assistant")[n % 2], f"<think>hm</think>t{n}") for n in range(1_000)
    ]
    rows = [
        (length, n, *turn)
        for length in (130, 1_000)
        for n, turn in enumerate(messages[:length])
    ]
    formatted = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), template
    ).collect()
    assert sorted(row.conv_id for row in formatted) == [130, 1_000]
    for row in formatted:
        *history, last = (text for _, text in messages[: row.conv_id])
        assert row.text == template(messages[: row.conv_id])
        assert row.rewrites_history == (template is forgetting_thoughts)
        expected_history = (
            [text.rpartition(">")[2] for text in history]
            if row.rewrites_history
            else history
        )
        assert extract_span_texts(row.text, row.spans) == [*expected_history, last]


def test_rejects_template_incorrectly_declared_chunkable(spark):
    turns = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(CONVERSATION)], TURNS_SCHEMA
    )
    with pytest.raises(PythonException, match="declared local"):
        format_conversations(turns, ChunkableTemplate(forgetting_thoughts)).collect()


def test_conversation_digests_handle_edge_case_rows(spark):
    long_text = generate_prose(1, 60_000)
    rows = [(1, None, "assistant", "last"), (1, 5, "user", None), (1, 5, None, "🙂")]
    rows += [(None, 0, "assistant", long_text)] + [(2, 0, "assistant", "<|")] * 300
    expected = []
    for conv_id, turns in [
        (1, [("", "🙂"), ("user", ""), ("assistant", "last")]),
        (None, [("assistant", long_text)]),
        (2, [("assistant", "<|")] * 300),
    ]:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append(
            (conv_id, len(turns), *digests, len(chat_markup.render(turns)), False)
        )
    turns = with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA))
    assert_same_rows(queries.conversation_digests(turns), expected)
    assert queries.conversation_digests(turns.limit(0)).collect() == []
