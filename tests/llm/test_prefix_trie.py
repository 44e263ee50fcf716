"""Tests for tree contraction and the prefix trie. All conversations are synthetic."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from millwatch.llm import queries, tree_contraction
from millwatch.llm.prefix_trie import build_prefix_trie
from millwatch.llm.tree_contraction import subtree_totals
from tests.checking import assert_same_rows
from tests.frames import make_df, groups_cut_above
from tests.llm import brute_force
from tests.llm.corpora import generate_prose, with_clashing_columns
from tests.llm.test_chat import TURNS_SCHEMA

FOREST_SCHEMA = "node BIGINT, parent BIGINT, weight INT"


def test_deep_and_wide_forest_contracts_in_few_rounds(spark, monkeypatch):
    rng = random.Random(2)
    # A chain ending in shorter random branches, a star, and an isolated node.
    parents = [
        None,
        *range(199),
        *(n - rng.choice([1, 1, 1, 2, 9]) for n in range(200, 400)),
    ]
    parents += [None, *[400] * 300, None]
    weights = [rng.choice([None, -3, 5]) for _ in parents]
    totals = [weight or 0 for weight in weights]
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            totals[parent] += totals[node]
    rake_spy = Mock(wraps=tree_contraction._rake)
    monkeypatch.setattr(tree_contraction, "_rake", rake_spy)
    nodes = make_df(spark, zip(range(len(parents)), parents, weights), FOREST_SCHEMA)
    assert_same_rows(subtree_totals(nodes, ["weight"]), enumerate(totals))
    assert rake_spy.call_count <= 16


def test_long_branching_conversations_contract_in_logarithmic_rounds(
    spark, monkeypatch
):
    prefix = [("user", f"turn {n}") for n in range(250)]
    conversations = {1: prefix, 2: prefix[:201], 3: [*prefix[:77], *prefix[:100]]}
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rake_spy = Mock(wraps=tree_contraction._rake)
    monkeypatch.setattr(tree_contraction, "_rake", rake_spy)
    assert_same_rows(
        queries.trie_report(make_df(spark, rows, TURNS_SCHEMA)),
        brute_force.trie_report(conversations),
    )
    assert rake_spy.call_count <= 8


def test_subtree_totals_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(
            make_df(spark, [(1, 2, 0), (2, 1, 0), (3, 1, 0)], FOREST_SCHEMA), ["weight"]
        )


def test_trie_report_handles_edge_cases_and_sliced_conversations(spark):
    hello = ("user", "hello  there\x0bfriend of mine")
    long_turn = ("user", generate_prose(1, 60_000))
    conversations = {
        n * 700 - 3_000: [hello, ("assistant", f"hi {n % 3}")][: n % 5]
        for n in range(30)
    }
    conversations |= {
        1: [hello] * 12,
        2: [hello] * 11 + [("", "")],
        3: [long_turn],
        4: [long_turn, hello],
    }
    conversations |= {5: [("ab", "c")], 6: [("a", "bc")]}
    rows = [
        (conv_id, 0 if conv_id == 1 else i**2 or None, role or None, text or None)
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    turns = with_clashing_columns(
        make_df(spark, [*reversed(rows), (None, 0, "ab", "c")], TURNS_SCHEMA)
    )
    # A conversation with a null ID counts as a member but is left out of reported IDs and digests.
    expected = [
        (*row[:-1], brute_force.digest("5")) if row[:2] == (5, 1) else row
        for row in brute_force.trie_report(conversations | {2**62: conversations[5]})
    ]
    with groups_cut_above(spark, 6):
        report = queries.trie_report(
            turns, make_df(spark, zip(conversations), "conv_id BIGINT")
        )
        assert_same_rows(report, expected)
    assert {dtype for _, dtype in report.dtypes[:-1]} == {"bigint"}


def test_trie_deduplicates_prefixes_and_round_trips_conversations(spark):
    hi = ("user", "hi")
    ok = ("assistant", "ok")
    blank = ("", "")
    conversations = {
        1: [hi, ok],
        2: [hi, ok, hi],
        3: [hi, blank],
        4: [],
        5: [hi, ok],
        None: [ok],
    }
    rows = [
        (conv_id, i, role or None, text or None)
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    turns = make_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS digest", "0 AS node"
    )
    trie = build_prefix_trie(turns, make_df(spark, [(4,)], "conv_id BIGINT"))
    stored_turns = trie.turns.collect()

    def reconstruct(node):
        matches = [turn for turn in stored_turns if turn.node == node]
        return (
            [*reconstruct(matches[0].parent), (matches[0].role, matches[0].text)]
            if matches
            else []
        )

    assert {
        end.conv_id: reconstruct(end.node) for end in trie.endings.collect()
    } == conversations
    assert len(stored_turns) == 5


def test_trie_report_is_empty_for_empty_input(spark):
    assert queries.trie_report(make_df(spark, [], TURNS_SCHEMA)).collect() == []
