"""Skew handling for ordered groups: split hot groups across tasks.

``Window.partitionBy(key)`` sends all rows for a key to one task, and one machine can produce a
third of a feed. A hot group, one with well over a task's fair share of rows or more than a task can
sort in memory, is therefore range-partitioned into slices. Windows run per slice and are combined
with one-row summaries of the other slices, so the results match those of the unsliced group. Other
groups are not split, and if none is hot the plan is an ordinary window. Larger inputs increase the
task count rather than the task size.

As in Spark's range partitioning, sampling only determines the slice boundaries. Every row is
processed, and the result does not depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from millwatch.primitives.lookup import SortedLookup
from millwatch.primitives.scans import Scan
from millwatch.settings import LONG_MAX
from millwatch.workspace import as_work_table, materialize

SLICE_COLUMN = "slice"
# Sentinel slice ID for unsliced groups once the hot groups have been materialized separately.
_UNSLICED = -1

# Session config: groups with more rows than this are split regardless of input size. The sorts
# of a trailing window together use about a kilobyte of task memory per row.
MAX_GROUP_ROWS_KEY = "spark.millwatch.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 750_000
_ROWS_PER_TASK = 150_000
# Splitting costs a few extra passes, so skip it for groups with fewer rows than this, or with
# no more than a couple of cores' share of the input.
_MIN_GROUP_ROWS = 100_000
_CORES_PER_GROUP = 2
_MAX_GROUP_SHARE = 0.25
_SLICES_PER_GROUP = 16
# Slices get larger rather than exceed this count, which bounds the size of every per-slice table.
_MAX_SLICES = 2**17
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slices:
    """Rows grouped by ``keys`` and sorted by ``order``, with hot groups split into slices.

    Attributes:
        cuts: the slice boundaries of hot groups. If set, the rows have a ``slice`` column. A
            group's slices have consecutive IDs, and rows that tie in ``order`` share a slice.
        tasks: the number of shuffle partitions, or None to use the session default.
        is_distributed: whether the rows have already been repartitioned by slice.
        is_set_aside: whether the hot groups are read from a separate work table.
        summaries: the per-slice summary table for each scanned column.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SortedLookup | None = None
    tasks: int | None = None
    is_distributed: bool = False
    is_set_aside: bool = False
    summaries: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE_COLUMN] if self.cuts else [*self.keys]

    @property
    def sort_key(self) -> Column:
        """The sort columns as a single expression."""
        return col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

    @property
    def is_cut(self) -> Column:
        """Whether a row's group was split. A group with a colliding hash counts as one slice."""
        return (
            col(SLICE_COLUMN) != _UNSLICED if self.is_set_aside else self._has_hot_hash
        )

    @property
    def _has_hot_hash(self) -> Column:
        hashes = ", ".join(
            map(str, sorted({boundary["group_hash"] for boundary in self.cuts.records}))
        )
        return expr(f"{_group_hash(self.keys)} IN ({hashes})")

    def window(self, descending: bool = False) -> WindowSpec:
        """Return a window over the ordered rows of each slice."""
        direction = desc if descending else asc
        return Window.partitionBy(*self.partition).orderBy(*map(direction, self.order))

    def across(self, descending: bool = False) -> WindowSpec:
        """Return a window over each group's ordered slices, for a table with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(
            desc(SLICE_COLUMN) if descending else SLICE_COLUMN
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs to ``rows``, which must have the key and sort columns."""
        if not self.cuts:
            return rows
        rows = self.cuts.with_rank(
            rows, SLICE_COLUMN, [col(name) for name in self.cuts.by.names]
        )
        if not self.is_set_aside:
            return rows
        return rows.withColumn(
            SLICE_COLUMN,
            when(self._has_hot_hash, col(SLICE_COLUMN)).otherwise(_UNSLICED),
        )

    def set_aside(self) -> Slices:
        """Materialize hot groups so repeated scans can summarize them without rereading the source.

        All other rows get a constant slice ID, so the optimizer prunes them from summary plans.
        """
        if not self.cuts or self.is_set_aside:
            return self
        hot_rows = as_work_table(self.rows.filter(self.is_cut))
        unsliced_rows = self.rows.filter(~self.is_cut).withColumn(
            SLICE_COLUMN, lit(_UNSLICED)
        )
        return replace(
            self,
            rows=unsliced_rows.unionByName(hot_rows),
            is_distributed=False,
            is_set_aside=True,
        )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by slice."""
        if self.tasks is None or not self.partition:
            return rows
        return rows.repartition(self.tasks, *self.partition)

    def distributed_rows(self) -> DataFrame:
        """Return the rows, repartitioning them by slice if needed."""
        return self.rows if self.is_distributed else self.distribute(self.rows)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Slices:
        """Apply a row-wise ``func``, which must preserve the key, sort and slice columns."""
        return replace(self, rows=func(self.rows))

    def scan(self, **scans: Scan) -> Slices:
        """Add a column for each of the `millwatch.primitives.scans`, computed over whole groups."""
        rows = self.distributed_rows().withColumns(
            {
                name: scan.within(self.window(scan.backwards))
                for name, scan in scans.items()
            }
        )
        if not self.cuts:
            return replace(self, rows=rows, is_distributed=True)
        summaries = materialize(
            self.rows.filter(self.is_cut)
            .groupBy(*self.partition)
            .agg(
                *(
                    scan.summary(self.sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        inherited = [
            scan.across(col(name), self.across(scan.backwards)).alias(name)
            for name, scan in scans.items()
        ]
        per_slice = summaries.select(
            *self.partition, struct(*inherited).alias("inherited")
        )
        rows = self.attach(rows, per_slice)
        combined = {
            name: scan.combine(col("inherited")[name], col(name))
            for name, scan in scans.items()
        }
        return replace(
            self,
            rows=rows.withColumns(combined).drop("inherited"),
            is_distributed=True,
            summaries={**self.summaries, **dict.fromkeys(scans, summaries)},
        )

    def attach(
        self, rows: DataFrame, per_slice: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Broadcast-join ``rows`` with a table of at most one row per slice of the hot groups."""
        return rows.join(broadcast(per_slice), self.partition, how)


@dataclass(frozen=True)
class SkewProfile:
    """Records whether a table has hot groups and how to size their slices. Keys must not be null.

    A profile can be reused for any derived table with no more rows per group, which avoids
    evaluating that table just to find that it needs no splitting.
    """

    keys: tuple[str, ...]
    group_rows: float
    slice_rows: float
    has_hot_group: bool
    tasks: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        min_rows: int = _MIN_GROUP_ROWS,
        sizes: DataFrame | None = None,
    ) -> SkewProfile:
        """Estimate the group sizes of ``rows`` in one pass over the key columns.

        Groups smaller than ``min_rows`` are not worth splitting, unless the session limit is lower.
        If each group's ``count`` is already known, provide it as ``sizes`` to skip the pass.
        """
        spark = rows.sparkSession
        max_rows = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))
        rate = 1.0
        if sizes is None:
            rate = _sampling_rate(min(max_rows, min_rows) / _SLICES_PER_GROUP)
            sizes = rows.select(*keys).sample(rate, seed=0).groupBy(*keys).count()
        size_stats = sizes.agg(F.sum("count"), F.max("count")).first()
        total_rows, largest_size = ((count or 0) / rate for count in size_stats)

        cores = spark.sparkContext.defaultParallelism
        fair_share = total_rows * min(_CORES_PER_GROUP / cores, _MAX_GROUP_SHARE)
        group_rows = min(max(fair_share, min_rows), max_rows)
        slice_rows = max(group_rows / _SLICES_PER_GROUP, total_rows / _MAX_SLICES, 1)
        group_rows = max(group_rows, 2 * slice_rows)
        return cls(
            tuple(keys),
            group_rows,
            slice_rows,
            largest_size > group_rows,
            _choose_task_count(total_rows, cores),
        )

    def cut(self, rows: DataFrame, order: Sequence[str]) -> Slices:
        """Slice ``rows``, which should be cheap to evaluate: hot groups are read several times."""
        slices = Slices(rows, self.keys, tuple(order), tasks=self.tasks)
        if not self.has_hot_group:
            return slices
        boundaries = SortedLookup.of(
            self._cut_points(rows, order), [*self.keys, *order]
        )
        if not boundaries.records:
            return slices
        slices = replace(slices, cuts=boundaries)
        return slices.transform(slices.with_slice)

    def cut_derived(self, rows: DataFrame, order: Sequence[str]) -> Slices:
        """Slice rows that are expensive to evaluate, computing them only once."""
        if self.has_hot_group:
            return self.cut(materialize(rows), order)
        return Slices(rows, self.keys, tuple(order))

    def join(self, rows: DataFrame, per_group: DataFrame, unique: str) -> DataFrame:
        """Skew-join ``rows`` with one row per group, replicated for each slice of a hot group.

        ``unique`` names a BIGINT column that is unique within each group.
        """
        slices = self.cut(rows, [unique])
        if slices.cuts:
            for name, bound in [
                ("first_slice", -LONG_MAX - 1),
                ("last_slice", LONG_MAX),
            ]:
                with_slice_id = slices.with_slice(
                    per_group.withColumn(unique, lit(bound))
                )
                per_group = with_slice_id.drop(unique).withColumnRenamed(
                    SLICE_COLUMN, name
                )
            slice_id = explode(sequence("first_slice", "last_slice"))
            per_group = per_group.withColumn(SLICE_COLUMN, slice_id).drop(
                "first_slice", "last_slice"
            )
        return slices.rows.join(per_group, slices.partition).drop(SLICE_COLUMN)

    def _cut_points(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        rate = _sampling_rate(self.slice_rows)
        group_window = Window.partitionBy(*self.keys)
        return (
            rows.select(*self.keys, *order)
            .sample(rate, seed=0)
            .withColumn("sample_rank", row_number().over(group_window.orderBy(*order)))
            .withColumn("sample_size", F.count("*").over(group_window))
            .filter(col("sample_size") > self.group_rows * rate)
            .filter(col("sample_rank") % round(self.slice_rows * rate) == 0)
            .select(
                *self.keys, *order, expr(_group_hash(self.keys)).alias("group_hash")
            )
        )


def in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: DataFrame | None = None,
) -> Slices:
    """Group ``rows`` by non-null ``keys``, sort them by ``order`` and split the hot groups."""
    return SkewProfile.of(rows, keys, sizes=sizes).cut(rows, order)


def _choose_task_count(rows: float, cores: int) -> int:
    """Use up to one task per core for modest inputs, and more as needed to keep tasks small."""
    return int(
        max(min(rows / 10_000, cores), min(rows / _ROWS_PER_TASK, _MAX_SLICES), 1)
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def _sampling_rate(slice_rows: float) -> float:
    return min(_SAMPLES_PER_SLICE / slice_rows, 1.0)
