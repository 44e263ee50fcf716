"""Compute subtree totals of a forest by parallel tree contraction (Miller and Reif, 1985).

Aggregating level by level needs one join per level. Contraction needs O(log n) joins regardless of
the tree's shape. Each round *rakes* all leaves into their parents, then *compresses* chains by
splicing out non-adjacent nodes that have a single child. A raked node's total is already final. A
spliced node's total is computed from its child's during expansion, which replays the rounds in
reverse order.

Child rows are aggregated before being joined to their parent, and the join key is always a node's
own id, so high fan-out nodes do not cause join skew. Each node stores the XOR of its children's
ids, which equals the remaining child's id once only one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from millwatch.workspace import as_work_table

# Every expansion step extends the same query plan, so truncate its lineage at this interval.
_EXPANSIONS_PER_TABLE = 4

Rank = Callable[[Column], Column]
"""Maps a node id to the zero-based round in which it has splice priority over its neighbours."""


def halving_rank(depth: Column) -> Column:
    """Count the trailing zero bits of ``depth``, a rank that halves a chain in every round."""
    return bit_count(depth.bitwiseXOR(depth - 1)) - 1


def subtree_totals(
    nodes: DataFrame, weight_cols: Sequence[str], rank: Rank = lambda node: lit(0)
) -> DataFrame:
    """Sum each of ``weight_cols`` over the subtree of every ``node``, including the node itself.

    ``nodes`` must be a forest with a unique BIGINT ``node``, a nullable ``parent`` and integer
    weights. Null weights count as 0. A cycle raises ValueError; empty input produces empty output.

    ``rank`` only affects the number of rounds. By default, priorities are pseudo-random and each
    round removes a third of a chain; with ids that encode the `halving_rank` of their depth, it
    removes half.
    """
    sums = _WeightArithmetic(weight_cols)
    rounds = _contract(nodes, sums, rank)
    totals = rounds.pop().select("node", col("own").alias("total"))
    for n_expanded, forest in enumerate(reversed(rounds), 1):
        totals = _expand(forest, totals, sums)
        if n_expanded % _EXPANSIONS_PER_TABLE == 0 and n_expanded < len(rounds):
            totals = as_work_table(totals)
    return totals.select("node", "total.*")


class _WeightArithmetic:
    """Field-wise arithmetic on weight structs, treating null as zero."""

    def __init__(self, names: Sequence[str]) -> None:
        self._names = names

    def of_row(self) -> Column:
        return self.add(struct(*self._names))

    def add(self, *terms: Column | str) -> Column:
        structs = [col(term) if isinstance(term, str) else term for term in terms]
        zero = lit(0).cast("long")
        totals = (
            sum((zeroifnull(s[name]) for s in structs), zero) for name in self._names
        )
        return struct(*(total.alias(name) for total, name in zip(totals, self._names)))

    def over_group(self, term: Column) -> Column:
        return struct(*(F.sum(term[name]).alias(name) for name in self._names))


def _contract(nodes: DataFrame, sums: _WeightArithmetic, rank: Rank) -> list[DataFrame]:
    """Return a snapshot of the forest for each round, flagging the nodes to splice out next.

    ``own`` is a node's weight plus all weights raked into it. ``above`` is the weight of the nodes
    spliced out between it and its current ``parent``. The last snapshot contains only leaves.
    """
    children = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children"), bit_xor("node").alias("child")
    )
    forest = nodes.select(
        "node", "parent", sums.of_row().alias("own"), sums.add().alias("above")
    )
    forest = forest.join(children, "node", "left").fillna(0, ["n_children", "child"])
    rounds = []
    while True:
        marked = forest.withColumn("is_spliced", _is_spliced(rank, len(rounds)))
        rounds.append(as_work_table(marked))
        min_children, max_children = (
            rounds[-1].agg(F.min("n_children"), F.max("n_children")).first()
        )
        if not max_children:
            return rounds
        if min_children:
            raise ValueError("the parents of some nodes form a cycle")
        forest = _rake(_compress(rounds[-1], sums), sums)


def _is_spliced(rank: Rank, round_idx: int) -> Column:
    """Check whether a non-root node has one child and priority over both neighbours this round."""

    def priority_key(name: str) -> Column:
        can_wait = rank(col(name)) != round_idx
        return struct(
            can_wait.alias("can_wait"), xxhash64(lit(round_idx), name).alias("drawn")
        )

    node_key, *neighbour_keys = map(priority_key, ("node", "parent", "child"))
    return (
        (col("n_children") == 1)
        & col("parent").isNotNull()
        & (node_key < least(*neighbour_keys))
    )


def _compress(forest: DataFrame, sums: _WeightArithmetic) -> DataFrame:
    """Splice out each flagged node by linking its child directly to its parent."""
    spliced = forest.filter("is_spliced")
    child_updates = spliced.select(
        col("child").alias("node"),
        col("parent").alias("new_parent"),
        sums.add("own", "above").alias("handed_down"),
    )
    parent_updates = spliced.groupBy(col("parent").alias("node")).agg(
        bit_xor(expr("node ^ child")).alias("swapped")
    )
    remaining = forest.filter("NOT is_spliced").join(child_updates, "node", "left")
    return remaining.join(parent_updates, "node", "left").select(
        "node",
        coalesce("new_parent", "parent").alias("parent"),
        "own",
        sums.add("above", "handed_down").alias("above"),
        "n_children",
        expr("child ^ coalesce(swapped, 0) AS child"),
    )


def _rake(forest: DataFrame, sums: _WeightArithmetic) -> DataFrame:
    """Remove all leaves and add their accumulated weights to their parents."""
    leaves = forest.filter("n_children = 0")
    raked = leaves.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_raked"),
        bit_xor("node").alias("raked_ids"),
        sums.over_group(sums.add("own", "above")).alias("raked"),
    )
    parents = forest.filter("n_children > 0").join(raked, "node", "left")
    return parents.select(
        "node",
        "parent",
        sums.add("own", "raked").alias("own"),
        "above",
        expr("n_children - coalesce(n_raked, 0) AS n_children"),
        expr("child ^ coalesce(raked_ids, 0) AS child"),
    )


def _expand(
    forest: DataFrame, next_totals: DataFrame, sums: _WeightArithmetic
) -> DataFrame:
    """Compute the ``total`` of each node in a round's forest from the next round's totals."""
    spliced = forest.filter("is_spliced").select(
        col("child").alias("node"), struct("node", "own").alias("spliced")
    )
    joined = (
        forest.filter("NOT is_spliced")
        .join(next_totals, "node", "left")
        .join(spliced, "node", "left")
    )
    # A node missing from the next round was raked, so its accumulated weight is its total.
    total = coalesce("total", "own")
    output_rows = array(
        struct("node", total.alias("total")),
        struct("spliced.node", sums.add("spliced.own", "above", total).alias("total")),
    )
    return joined.select(inline(output_rows)).filter("node IS NOT NULL")
