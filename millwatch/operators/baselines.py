"""Per-series baseline mean and standard deviation, clipped to exclude faults and error codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON
from millwatch.primitives.groups import Key, collect_numeric_columns
from millwatch.primitives.slices import SLICE_COLUMN, in_slices
from millwatch.schemas import SERIES_KEYS
from millwatch.workspace import as_work_table, materialize

_BASELINE_COLUMNS = (*SERIES_KEYS, "readings", "kept", "rounds", "mean", "std_dev")
_CLIP_PROGRESS_SCHEMA = (
    "device_id STRING, metric STRING, readings BIGINT, kept BIGINT, rounds BIGINT, mean DOUBLE, "
    "std_dev DOUBLE, low DOUBLE, high DOUBLE, low_slice INT, high_slice INT, done BOOLEAN"
)


def sigma_clip(readings: DataFrame, std_devs: float = 3.0) -> DataFrame:
    """Iteratively drop values more than ``std_devs`` from the mean until convergence.

    Returns each series' count of ``readings``, the number ``kept`` with their mean and std_dev,
    and the number of clipping ``rounds`` that dropped at least one value.
    """
    series = in_slices(readings, SERIES_KEYS, ["value", "seq"])
    unsliced = series.rows.filter(~series.is_cut) if series.cuts else series.rows
    baselines = _run_clip_pass(unsliced.select(*SERIES_KEYS, "value"), std_devs).select(
        *_BASELINE_COLUMNS
    )
    if series.cuts:
        sliced = series.rows.filter(series.is_cut).select(
            *SERIES_KEYS, SLICE_COLUMN, "value"
        )
        baselines = baselines.unionByName(_clip_sliced(materialize(sliced), std_devs))
    return baselines.withColumn("rounds", col("rounds").cast("int"))


def _clip_sliced(values: DataFrame, std_devs: float) -> DataFrame:
    """Sigma-clip series that are too large for one task and have been sliced by value range.

    Clipping only removes values from the tails, so a pass needs individual values for the two
    boundary slices and a partial aggregate for each other slice. A pass stops early if a clipping
    bound falls inside an aggregated slice, which the next pass expands into individual values.
    """
    value = col("value")
    pending = values.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("readings"),
        lit(0).alias("rounds"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.min(SLICE_COLUMN).alias("low_slice"),
        F.max(SLICE_COLUMN).alias("high_slice"),
    )
    boundary_slice_value = when(
        col(SLICE_COLUMN).isin(col("low_slice"), col("high_slice")), value
    )
    baselines = None
    while True:
        partials = (
            # Safe to broadcast: one pending row per sliced series, so fewer rows than slices.
            values.join(broadcast(pending), list(SERIES_KEYS))
            .filter(value.between(col("low"), col("high")))
            .groupBy(
                *SERIES_KEYS, "readings", "rounds", SLICE_COLUMN, boundary_slice_value
            )
            .agg(moments.summarize("value").alias("part"))
            .select(*SERIES_KEYS, "readings", "rounds", SLICE_COLUMN, "part.*")
        )
        progress = as_work_table(_run_clip_pass(partials, std_devs))
        converged = progress.filter("done").select(*_BASELINE_COLUMNS)
        baselines = converged if baselines is None else baselines.unionByName(converged)
        pending = progress.filter(~col("done"))
        if pending.isEmpty():
            return baselines


def _run_clip_pass(df: DataFrame, std_devs: float) -> DataFrame:
    """Run one clipping pass per series, on raw values or partial aggregates from `_clip_sliced`."""
    numeric_columns = [name for name in df.columns if name not in SERIES_KEYS]

    def clip_series(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = collect_numeric_columns(batches, numeric_columns)
        if "value" in partials:
            values, counts = np.unique(partials["value"], return_counts=True)
            zeros = np.zeros(len(counts), np.int32)
            partials = dict(
                count=counts, mean=values, m2=zeros, min=values, max=values, slice=zeros
            )
            reading_count, rounds = counts.sum(), 0
        else:
            reading_count = partials.pop("readings")[0]
            rounds = partials.pop("rounds")[0]
        result = {
            "readings": reading_count,
            **_clip_parts(partials, int(rounds), std_devs),
        }
        key_columns = {
            name: pa.repeat(value, 1) for name, value in zip(SERIES_KEYS, key)
        }
        yield pa.record_batch(
            {**key_columns, **{name: [value] for name, value in result.items()}}
        )

    return df.groupBy(*SERIES_KEYS).applyInArrow(clip_series, _CLIP_PROGRESS_SCHEMA)


def _clip_parts(partials: dict[str, np.ndarray], rounds: int, std_devs: float) -> dict:
    """Clip until convergence, or until a partial aggregate would have to be split."""
    while True:
        count = partials["count"].sum()
        low = partials["min"].min()
        high = partials["max"].max()
        mean = np.clip((partials["count"] * partials["mean"]).sum() / count, low, high)
        std_dev = np.sqrt(
            (partials["m2"] + partials["count"] * (partials["mean"] - mean) ** 2).sum()
            / count
        )
        threshold = (std_devs + EPSILON) * std_dev if std_dev > EPSILON else np.inf
        fully_clipped = (partials["min"] - mean > threshold) | (
            mean - partials["max"] > threshold
        )
        has_outliers = (partials["max"] - mean > threshold) | (
            mean - partials["min"] > threshold
        )
        must_split = (has_outliers & ~fully_clipped).any()
        if must_split or not fully_clipped.any() or fully_clipped.all():
            stats = dict(
                kept=count,
                rounds=rounds,
                mean=mean,
                std_dev=std_dev,
                low=low,
                high=high,
            )
            # Both bounds fall in the outermost remaining slices, so the next pass expands those.
            remaining_slices = (
                partials[SLICE_COLUMN][~fully_clipped]
                if must_split
                else partials[SLICE_COLUMN]
            )
            boundary_slices = dict(
                low_slice=remaining_slices.min(), high_slice=remaining_slices.max()
            )
            return {**stats, **boundary_slices, "done": not must_split}
        partials = {name: column[~fully_clipped] for name, column in partials.items()}
        rounds += 1
