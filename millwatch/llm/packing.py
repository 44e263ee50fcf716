"""Best-fit packing of token pieces into sequences using an island-model genetic algorithm.

Pieces are split into equal-sized shards, each a representative sample of the length distribution.
Several islands evolve packings for the same shard, each in its own Spark group. After every epoch,
a shuffle migrates each island's best packing to the next island in the ring. The search uses only
lengths; token ids are joined back once at the end. Each shard leaves about one sequence partially
filled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millwatch.llm.bin_evolution import Island
from millwatch.llm.frames import with_global_position, unique_column_name
from millwatch.workspace import as_work_table

_PACKINGS_SCHEMA = "shard BIGINT, island INT, lengths ARRAY<INT>, bins ARRAY<INT>, n_bins INT, unevenness DOUBLE"


@dataclass(frozen=True)
class PackingSettings:
    """Genetic algorithm settings for each shard of at most ``shard_pieces`` pieces.

    Each of a shard's ``islands`` keeps ``population`` packings and generates ``children`` offspring
    per epoch for ``epochs`` epochs. An island stops early once it finds a provably optimal packing.
    """

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children: int = 50
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "shard_pieces, islands, population and epochs must be at least 1"
            )


def pack_pieces(
    pieces: DataFrame, capacity: int, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id, piece, length`` columns. A length that is null, negative or above
    ``capacity`` raises ``ValueError``. Offsets are contiguous from 0. Null ids and duplicate rows
    are packed like any other piece, and empty input gives empty output. The result is independent
    of partitioning, except that identical pieces may swap places. Existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "key")
    length = col("length")
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    keyed_df = as_work_table(keyed_df)
    n_rows, n_valid = keyed_df.agg(
        count("*"), count_if(length.between(0, capacity))
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length from 0 to {capacity}"
        )

    n_shards = max(math.ceil(n_rows / settings.shard_pieces), 1)
    hashed_df = keyed_df.select(
        row_id_col, length.cast("int"), xxhash64("doc_id", "piece").alias("lot")
    )
    items = with_global_position(hashed_df, "lot", "length").withColumns(
        {"shard": col("position") % n_shards, "item": expr(f"position DIV {n_shards}")}
    )
    sequence_id = col("shard") * settings.shard_pieces + col("bin")
    binned_df = items.join(_assign_bins(items, capacity, settings), ["shard", "item"])
    end_offset = F.sum(length).over(Window.partitionBy("shard", "bin").orderBy("item"))
    assignments = binned_df.select(
        row_id_col,
        sequence_id.alias("sequence_id"),
        (end_offset - length).alias("offset"),
    )
    return keyed_df.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence with ``ids, doc_ids, offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_bins(
    items: DataFrame, capacity: int, settings: PackingSettings
) -> DataFrame:
    """Return the ``bin`` for each ``shard`` and ``item`` from the best packing across islands."""
    lengths = sort_array(collect_list(struct("item", "length")))["length"]
    shards = items.groupBy("shard").agg(lengths.alias("lengths"))
    packings = shards.select(
        "shard",
        explode(sequence(lit(0), lit(settings.islands - 1))).alias("island"),
        "lengths",
        lit(None).cast("ARRAY<INT>").alias("bins"),
    )
    for epoch in range(settings.epochs):
        packings = _run_epoch(packings, epoch, capacity, settings)
    sort_key = struct("n_bins", -col("unevenness"), "bins")
    best_packings = packings.groupBy("shard").agg(F.min(sort_key)["bins"].alias("bins"))
    return best_packings.select("shard", posexplode("bins").alias("item", "bin"))


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, settings: PackingSettings
) -> DataFrame:
    """Evolve each island and copy its elite to the next island, returning one row per packing."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, [settings.seed, shard, island_id, epoch])
        population = [bins.values.to_numpy() for bins in group["bins"].drop_null()]
        population = population or island.founders(settings.population)
        population = island.evolve(population, settings.population, settings.children)

        solutions = [*population, population[0]]
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % settings.islands
        ]
        fitness = [island.fitness(bins) for bins in solutions]
        return pa.table(
            {
                "shard": pa.array([shard] * len(solutions), pa.int64()),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(population), pa.list_(pa.int32())
                ),
                "bins": pa.array(solutions, pa.list_(pa.int32())),
                "n_bins": pa.array(
                    [-neg_n_bins for neg_n_bins, _ in fitness], pa.int32()
                ),
                "unevenness": pa.array(
                    [unevenness for _, unevenness in fitness], pa.float64()
                ),
            }
        )

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )
