"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, even for long chains. Adjacency
lists are never collected: every step is an aggregation and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millwatch.primitives.joins import join_aggregates
from millwatch.workspace import as_work_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    Edge endpoints are read from columns ``a`` and ``b``. Self-loops are ignored.
    """
    parent_edges = as_work_table(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )
    while not _is_forest_of_stars(parent_edges):
        parent_edges = as_work_table(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_aggregates(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_aggregates(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
