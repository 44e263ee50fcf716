"""Build a trie of conversation prefixes and compute the tokens saved by prefix sharing.

A node is a distinct sequence of leading turns, and its *members* are the conversations that start
with it. Training or serving them as a tree processes each node's last turn once instead of once per
member. Subtree totals come from `millwatch.llm.tree_contraction`.

Texts are hashed map-side. A prefix is identified by the sum of its turns' hashes, each salted with
its depth and split into four 60-bit lanes. Unlike a hash chain, this sum can be computed slice by
slice, so no single task has to hold a very long conversation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    unhex,
)

from millwatch.llm.frames import text_or_empty
from millwatch.llm.tree_contraction import halving_rank, subtree_totals
from millwatch.primitives import scans
from millwatch.primitives.joins import join_aggregates
from millwatch.primitives.slices import SkewProfile
from millwatch.workspace import as_work_table

_ROOT = -1
_LANES, _LANE_DIGITS = 4, 15
# A node id is a turn id followed by this many bits holding the halving rank of its depth.
_RANK_BITS = 6


class Trie(NamedTuple):
    """The result of `build_prefix_trie`.

    Attributes:
        nodes: ``node`` and ``parent`` (arbitrary ids); ``depth``; the smallest member ``conv_id``,
            whose leading turns form the prefix; ``parent_conv_id``; the member count ``n_convs``;
            ``n_children``; ``n_tokens`` of the last turn; and the leaf count ``n_leaves`` and
            ``saved_tokens``, both summed over the subtree including the node itself.
        endings: for each ``conv_id``, the ``node`` that represents the full conversation.
        turns: for each non-root ``node``, its ``parent`` and the ``role`` and ``text`` of its last
            turn. With ``endings``, this encodes all conversations with each prefix stored once.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
) -> Trie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with an empty root at depth 0.

    ``conversations`` may list additional ``conv_id``s; those without turns end at the root.
    ``n_tokens`` is the token count of a row and defaults to the `word_count` of its text. A node
    saves ``(n_convs - 1) * n_tokens`` tokens.

    A null role or text is treated as empty, and texts are never truncated. Turns are ordered by
    turn number (nulls first), then by the digest of role and text; duplicate rows count as separate
    turns. Rows with a null ``conv_id`` form one conversation, which supplies a node's ``conv_id``
    only if it is the sole member. Other columns are ignored. With no conversations, the trie has no
    nodes, not even a root.
    """
    hashed_turns = _hash_turns(turns, n_tokens)
    prefixes = conv_prefixes = as_work_table(_compute_prefix_hashes(hashed_turns))
    if conversations is not None:
        conv_prefixes = conv_prefixes.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    empty_prefix = _prefix_digest([lit(0)] * _LANES)
    full_prefix = coalesce(max_by("prefix", "depth"), empty_prefix).alias("prefix")
    final_prefixes = as_work_table(conv_prefixes.groupBy("conv_id").agg(full_prefix))

    root_cols = {
        "node": lit(_ROOT),
        "depth": lit(0),
        "n_tokens": lit(0),
        "prefix": empty_prefix,
    }
    memberships = prefixes.unionByName(
        final_prefixes.withColumns(root_cols), allowMissingColumns=True
    )
    min_exprs = (
        F.min(name).alias(name) for name in ("node", "depth", "conv_id", "n_tokens")
    )
    nodes = memberships.groupBy("prefix", "shorter").agg(
        *min_exprs, count("*").alias("n_convs")
    )
    nodes = as_work_table(nodes)
    linked_nodes = as_work_table(_with_parent_and_child_count(nodes))

    weights = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("n_tokens"),
    }
    totals = subtree_totals(
        linked_nodes.withColumns(weights), list(weights), _node_rank
    )
    endings = join_aggregates(
        final_prefixes, nodes.select("prefix", "node"), ["prefix"]
    ).drop("prefix")
    return Trie(
        linked_nodes.join(totals, "node"),
        endings,
        _join_last_turns(linked_nodes, hashed_turns, turns),
    )


def _node_rank(node: Column) -> Column:
    return node.bitwiseAND(2**_RANK_BITS - 1)


def _turn_digest() -> Column:
    role = text_or_empty("role")
    text = text_or_empty()
    return unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).alias(
        "digest"
    )


def _hash_turns(turns: DataFrame, n_tokens: Column | None) -> DataFrame:
    """Replace texts with digests and assign turn ids. A node uses the smallest id ending at it."""
    n_tokens = word_count(text_or_empty()) if n_tokens is None else n_tokens
    hashed_turns = turns.select(
        "conv_id",
        "turn",
        _turn_digest(),
        n_tokens.cast("long").alias("n_tokens"),
        monotonically_increasing_id().alias("turn_id"),
    )
    # Materialize so that the generated ids stay stable.
    return as_work_table(hashed_turns)


def _join_last_turns(
    nodes: DataFrame, hashed_turns: DataFrame, turns: DataFrame
) -> DataFrame:
    """Join each node to its last turn's role and text, deduplicating turns before the join."""
    content_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    texts = turns.select(*content_cols).distinct().select("*", _turn_digest())
    node_turns = nodes.select(
        "node", "parent", shiftright("node", _RANK_BITS).alias("turn_id")
    )
    node_turns = node_turns.join(hashed_turns.select("turn_id", "digest"), "turn_id")
    return join_aggregates(node_turns, texts, ["digest"]).drop("turn_id", "digest")


def _compute_prefix_hashes(hashed_turns: DataFrame) -> DataFrame:
    """Compute each turn's prefix hash including (``prefix``) and excluding (``shorter``) it."""
    hashed_turns = hashed_turns.withColumn("conversation", struct("conv_id"))
    skew_profile = SkewProfile.of(hashed_turns, ["conversation"])
    sliced_turns = skew_profile.cut(hashed_turns, ["turn", "digest", "turn_id"]).scan(
        depth=scans.row_number()
    )

    salted_hash = sha2(concat_ws(":", "depth", F.hex("digest")), 256)
    lane_starts = range(1, _LANES * _LANE_DIGITS, _LANE_DIGITS)
    lanes = [
        conv(substring("hash", start, _LANE_DIGITS), 16, 10) for start in lane_starts
    ]
    lane_cols = {
        f"own_{i}": lane.cast("decimal(28, 0)") for i, lane in enumerate(lanes)
    }
    prefix_sums = sliced_turns.transform(
        lambda df: df.withColumn("hash", salted_hash).withColumns(lane_cols)
    )
    prefix_sums = prefix_sums.scan(
        **{f"sum_of_{name}": scans.running_sum(col(name)) for name in lane_cols}
    )
    return prefix_sums.rows.select(
        "conv_id",
        (shiftleft("turn_id", _RANK_BITS) + halving_rank(col("depth"))).alias("node"),
        "depth",
        "n_tokens",
        _prefix_digest([col(f"sum_of_{name}") for name in lane_cols]).alias("prefix"),
        _prefix_digest([col(f"sum_of_{name}") - col(name) for name in lane_cols]).alias(
            "shorter"
        ),
    )


def _prefix_digest(lane_sums: list[Column]) -> Column:
    return unhex(md5(concat_ws(",", *lane_sums)))


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, ``parent_conv_id`` and ``n_children`` to each node."""
    parents = nodes.selectExpr(
        "prefix AS shorter", "node AS parent", "conv_id AS parent_conv_id"
    )
    child_counts = nodes.groupBy(col("shorter").alias("prefix")).agg(
        count("*").alias("n_children")
    )
    joined_df = join_aggregates(nodes, parents, ["shorter"], "left").join(
        child_counts, "prefix", "left"
    )
    return joined_df.fillna(0, ["n_children"]).drop("prefix", "shorter")
