"""An exact nearest-neighbour join for low-dimensional vectors that avoids a cross join.

For each kind, a k-d tree built from sample medians splits the space into cells with roughly equal
candidate counts. A probe searches its own cell first, then expands the search region until it has
enough matches. Those matches give an upper bound on the neighbour distance, so the final pass only
searches cells within that radius.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    pandas_udf,
    row_number,
    when,
)

from millwatch.workspace import as_work_table, materialize

_CELL_ROWS = 2_048
# Approximate cap, since cell boundaries are serialized with each task. Beyond it, cells get larger.
_MAX_CELLS = 2**15
_SAMPLES_PER_CELL = 32
_DISTANCES_PER_BATCH = 2**21
# Number of tree levels to move up when a search region has too few matches.
_SEARCH_EXPANSION_FACTOR = 2


def find_nearest_neighbours(
    probes: DataFrame, candidates: DataFrame, count: int, cell_rows: int = _CELL_ROWS
) -> DataFrame:
    """Find each probe's ``count`` nearest candidates of the same ``kind`` and another ``owner``.

    Both inputs have the columns ``kind``, ``owner``, a BIGINT ``id`` and a finite ``vector``. The
    result has ``probe_id``, ``position``, the candidate's ``owner`` and ``id``, and ``distance``.
    """
    candidates = materialize(_limit_duplicate_vectors(candidates, count))
    cell_index = _CellIndex.fit(candidates, cell_rows)
    home_cell = get(cell_index.within(lit(0.0)), 0)
    candidates = candidates.withColumn("cell", home_cell)

    # A probe's ``region`` is the root of the subtree it has fully searched.
    pending = probes.withColumn("home", home_cell).withColumn("region", col("home"))
    probe_cells = pending.withColumn("cell", col("home"))
    top_matches = None
    probe_bounds = None
    for levels_up in itertools.count(
        _SEARCH_EXPANSION_FACTOR, _SEARCH_EXPANSION_FACTOR
    ):
        matches = _search_cells(probe_cells, candidates, count)
        top_matches = as_work_table(
            _keep_nearest(
                matches if top_matches is None else top_matches.union(matches), count
            )
        )
        radii = top_matches.groupBy(col("probe_id").alias("id"))
        radii = radii.agg(
            when(F.count("*") == count, F.max("distance")).alias("radius")
        )
        with_radius = as_work_table(pending.join(radii, "id", "left"))
        probe_bounds = (
            with_radius
            if probe_bounds is None
            else probe_bounds.unionByName(with_radius)
        )
        pending = with_radius.where(col("radius").isNull() & (col("region") > 1)).drop(
            "radius"
        )
        if pending.isEmpty():
            break
        levels = f"least({levels_up}, length(bin(home)) - 1)"
        region = f"(home >> {levels})"
        region_cells = expr(
            f"sequence({region} << {levels}, (({region} + 1) << {levels}) - 1)"
        )
        probe_cells = _find_unsearched_cells(pending, region_cells)
        pending = pending.withColumn("region", expr(region))

    probe_cells = _find_unsearched_cells(
        probe_bounds.dropna(subset="radius"), cell_index.within(col("radius"))
    )
    nearest = _keep_nearest(
        top_matches.union(_search_cells(probe_cells, candidates, count)), count
    )
    return nearest.select(
        "probe_id", _distance_rank().alias("position"), "owner", "id", "distance"
    )


def _distance_rank() -> Column:
    return row_number().over(
        Window.partitionBy("probe_id").orderBy("distance", "owner", "id")
    )


def _keep_nearest(matches: DataFrame, count: int) -> DataFrame:
    return (
        matches.withColumn("rank", _distance_rank())
        .where(col("rank") <= count)
        .drop("rank")
    )


def _find_unsearched_cells(probes: DataFrame, cells: Column) -> DataFrame:
    """Explode each probe's ``cells`` and keep those outside its already searched ``region``."""
    ancestor = expr("cell >> (length(bin(cell)) - length(bin(region)))")
    return probes.withColumn("cell", explode(cells)).where(ancestor != col("region"))


def _limit_duplicate_vectors(candidates: DataFrame, count: int) -> DataFrame:
    """Cap duplicate vectors, which no tree split can separate, without changing the results.

    A probe excludes one owner, so ``count`` duplicates per owner and twice that in total suffice.
    """
    for partition_cols, limit in [
        (["kind", "vector", "owner"], count),
        (["kind", "vector"], 2 * count),
    ]:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("owner", "id")
        )
        candidates = (
            candidates.withColumn("twin", rank).where(col("twin") <= limit).drop("twin")
        )
    return candidates


@dataclass(frozen=True)
class _PartitionTree:
    """A complete k-d tree stored in arrays. The root is 1; node i has children 2i and 2i + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cell_count: int) -> _PartitionTree:
        axes = np.zeros(cell_count, int)
        cuts = np.zeros(cell_count)
        node_points = [None, sample]
        for node in range(1, cell_count):
            points = node_points[node]
            is_left = np.zeros(len(points), bool)
            if len(points):
                axes[node] = points.std(axis=0).argmax()
                cuts[node] = np.median(points[:, axes[node]])
                is_left = points[:, axes[node]] <= cuts[node]
            node_points += [points[is_left], points[~is_left]]
        return cls(axes, cuts)

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with its own cell and those strictly within its radius."""
        row = np.arange(len(points))
        node = np.ones(len(points), int)
        offsets = np.zeros_like(points)
        for _ in range(len(self.cuts).bit_length() - 1):
            split_offset = points[row, self.axes[node]] - self.cuts[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row)), self.axes[node]] = split_offset
            visit_far = np.linalg.norm(far_offsets, axis=1) < radii[row]
            near_node = 2 * node + (split_offset > 0)
            row = np.r_[row, row[visit_far]]
            node = np.r_[near_node, near_node[visit_far] ^ 1]
            offsets = np.r_[offsets, far_offsets[visit_far]]
        return row, node


@dataclass(frozen=True)
class _CellIndex:
    """A spatial index with one k-d tree for each kind that needs more than one cell."""

    trees: dict[str, _PartitionTree]

    @classmethod
    def fit(cls, candidates: DataFrame, cell_rows: int) -> _CellIndex:
        cell_rows = max(cell_rows, candidates.count() // _MAX_CELLS)
        sizes = dict(
            candidates.groupBy("kind").count().where(col("count") > cell_rows).collect()
        )
        large_kinds = candidates.where(col("kind").isin(*sizes)).select(
            "kind", "vector"
        )
        sample = (
            large_kinds.sample(min(_SAMPLES_PER_CELL / cell_rows, 1.0), seed=0)
            .toArrow()
            .to_pandas()
        )
        return cls(
            {
                kind: _PartitionTree.fit(
                    np.stack(vectors), 2 ** (sizes[kind] // cell_rows).bit_length()
                )
                for kind, vectors in sample.groupby("kind")["vector"]
            }
        )

    def within(self, radius: Column) -> Column:
        """Return the cell for ``kind`` and ``vector``, plus those strictly within ``radius``."""
        single_cell = _PartitionTree.fit(np.empty((0, 0)), 1)

        def find_cells(
            kinds: pd.Series, vectors: pd.Series, radii: pd.Series
        ) -> pd.Series:
            points = np.stack(vectors)
            max_distances = radii.to_numpy()
            pairs = []
            for kind, indices in kinds.groupby(kinds).indices.items():
                row, node = self.trees.get(kind, single_cell).reach(
                    points[indices], max_distances[indices]
                )
                pairs.append([indices[row], node])
            row, node = np.hstack(pairs)
            return pd.Series(
                np.split(node[row.argsort()], np.bincount(row).cumsum()[:-1])
            )

        return pandas_udf(find_cells, "ARRAY<BIGINT>")("kind", "vector", radius)


def _search_cells(probes: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` nearest candidates for each probe and ``cell`` by brute force."""
    schema = "probe_id BIGINT, owner STRING, id BIGINT, distance DOUBLE"

    def search_cell(
        probe_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probe_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values(["owner", "id"])
        owner_codes, owners = pd.factorize(candidate_pdf["owner"])
        coordinates = np.stack(candidate_pdf["vector"], axis=1)
        results = []
        batch_size = max(_DISTANCES_PER_BATCH // len(candidate_pdf), 1)
        for start in range(0, len(probe_pdf), batch_size):
            batch = probe_pdf.iloc[start : start + batch_size]
            pairs = zip(np.stack(batch["vector"], axis=1), coordinates)
            sq_distances = sum(np.subtract.outer(x, y) ** 2 for x, y in pairs)
            sq_distances[
                np.equal.outer(owners.get_indexer(batch["owner"]), owner_codes)
            ] = np.inf
            for _ in range(count):
                probe_idx = np.arange(len(batch))
                nearest_idx = sq_distances.argmin(axis=1)
                match = candidate_pdf.iloc[nearest_idx][["owner", "id"]]
                distance = np.sqrt(sq_distances[probe_idx, nearest_idx])
                results.append(
                    match.assign(probe_id=batch["id"].to_numpy(), distance=distance)
                )
                sq_distances[probe_idx, nearest_idx] = np.inf
        matches = pd.concat(results)
        return matches[np.isfinite(matches["distance"])]

    grouped = probes.groupBy("kind", "cell").cogroup(candidates.groupBy("kind", "cell"))
    return grouped.applyInPandas(search_cell, schema)
