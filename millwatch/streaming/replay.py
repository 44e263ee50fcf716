"""Replay a recorded table through a streaming job, to test the job or to try new settings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from millwatch.jobs.progress import get_seq_boundaries
from millwatch.primitives import scans
from millwatch.primitives.planning import repartition_if_small
from millwatch.primitives.slices import in_slices
from millwatch.sources.folders import Folder
from millwatch.streaming.feed import Feed
from millwatch.workspace import materialize, new_work_folder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replay:
    """A recorded table split into batches, where ``instalment`` is each row's batch number.

    ``ends_at`` is the last arrival time, set only if the batches are ordered by arrival time.
    """

    recording: DataFrame
    instalment: Column
    ends_at: int | None = None

    @classmethod
    def in_any_order(cls, recording: DataFrame, instalments: int = 2) -> Replay:
        """Split by row hash, so each batch spans the whole recording and many rows arrive late."""
        return cls(recording, pmod(xxhash64(*recording.columns), lit(instalments)))

    @classmethod
    def in_seq_order(cls, recording: DataFrame, instalments: int = 2) -> Replay:
        """Split into batches that cover consecutive seq ranges."""
        return cls(
            recording,
            _count_below(col("seq"), get_seq_boundaries(recording, instalments)),
        )

    @classmethod
    def in_arrival_order(cls, recording: DataFrame, instalments: int = 2) -> Replay:
        """Split into batches that are ordered by both seq and arrival_ts.

        Every arrival time is a candidate split point. Logs a warning if too few are valid.
        """
        arrival_ts = col("arrival_ts")
        arrivals_df = _aggregate_by_arrival(recording)
        min_ts, max_ts = arrivals_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
        if min_ts is None:
            return cls(recording, lit(0))
        splits_df = _find_split_points(arrivals_df)
        bounds = []
        for i in range(1, instalments):
            distance = F.abs(
                arrival_ts - (min_ts + (max_ts - min_ts) * i / instalments)
            )
            nearest = (
                splits_df.filter(~arrival_ts.isin(bounds))
                .orderBy(distance, arrival_ts)
                .first()
            )
            if nearest is None:
                _log.warning(
                    "seq and arrival_ts allow %d of %d instalments", i, instalments
                )
                break
            bounds.append(nearest.arrival_ts)
        return cls(recording, _count_below(arrival_ts, bounds), max_ts)

    @classmethod
    def by_shares(cls, recording: DataFrame, fractions: Sequence[float]) -> Replay:
        """Like `in_arrival_order`, but end batch n at the last split point within ``fractions[n]``.

        ``fractions`` are cumulative fractions of the row count, in ascending order. A batch may be
        empty; one extra batch holds the remaining rows.
        """
        arrival_ts = col("arrival_ts")
        arrivals_df = _aggregate_by_arrival(recording)
        row_count, max_ts = arrivals_df.agg(F.sum("rows"), F.max(arrival_ts)).first()
        if max_ts is None:
            return cls(recording, lit(0))
        exprs = (
            F.max(when(col("rows_so_far") <= f * row_count, arrival_ts))
            for f in fractions
        )
        bounds = [
            ts
            for ts in _find_split_points(arrivals_df).agg(*exprs).first()
            if ts is not None
        ]
        return cls(
            recording,
            _count_below(arrival_ts, bounds) + len(fractions) - len(bounds),
            max_ts,
        )

    @cached_property
    def work(self) -> Folder:
        """A new folder for the job's ``landed`` files, its ``output`` and its ``checkpoint``."""
        spark = self.recording.sparkSession
        work_dir = Folder(spark, new_work_folder(spark, "replay"))
        Folder(spark, work_dir / "landed").create()
        return work_dir

    @cached_property
    def numbers(self) -> list[int]:
        """The numbers of the non-empty batches, which are staged for `land` on first access."""
        batched_df = repartition_if_small(self.recording).withColumn(
            "instalment", self.instalment
        )
        batched_df.write.parquet(self.work / "staged", partitionBy="instalment")
        return sorted(map(int, self.work.values_of("instalment", under="staged")))

    def land(self, batch_number: int) -> None:
        """Atomically move a staged batch into the `feed`."""
        if batch_number in self.numbers:
            self.work.rename(
                f"staged/instalment={batch_number}", f"landed/{batch_number}"
            )

    def feed(self, every: str | None = None) -> Feed:
        """Return a streaming source that reads the landed batches."""
        return Feed(
            self.work / "landed", every=every, whole_instants=self.ends_at is not None
        )

    def through(self, start_job: Callable, **kwargs) -> str:
        """Land the batches one at a time, running the job to completion after each.

        ``start_job`` starts one of this package's jobs, and ``kwargs`` are any arguments it needs
        beyond its feed, output and checkpoint. Returns the output path.
        """
        spark = self.recording.sparkSession
        output = self.work / "output"
        checkpoint = self.work / "checkpoint"
        for batch_number in self.numbers:
            self.land(batch_number)
            start_job(
                spark, self.feed(), output, checkpoint=checkpoint, **kwargs
            ).awaitTermination()
        return output


def _aggregate_by_arrival(recording: DataFrame) -> DataFrame:
    bounds = F.min("seq").alias("least"), F.max("seq").alias("greatest")
    return materialize(
        recording.groupBy("arrival_ts").agg(*bounds, count("*").alias("rows"))
    )


def _find_split_points(arrivals_df: DataFrame) -> DataFrame:
    """Return the arrival times at which every row so far has a lower seq than every later row."""
    return (
        in_slices(arrivals_df, [], ["arrival_ts"])
        .scan(
            before=scans.running_max(col("greatest")),
            next=scans.lead(col("least")),
            rows_so_far=scans.running_sum(col("rows")),
        )
        .scan(after=scans.remaining_min(col("next")))
        .rows.filter(col("before") < col("after"))
    )


def _count_below(value: Column, bounds: list[int]) -> Column:
    return sum(((value > bound).cast("int") for bound in bounds), lit(0))
