"""Fleet-wide similarity search for one-minute intervals that resemble a confirmed fault."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, forall, lit, pmod, when

from millwatch.functions.numbers import floor_div, is_finite
from millwatch.functions.times import MINUTE, floor_to
from millwatch.operators.signals import BUCKET_MILLIS, bucket_means
from millwatch.primitives.joins import prefilter
from millwatch.primitives.neighbours import find_nearest_neighbours
from millwatch.primitives.spans import summarize_spans
from millwatch.schemas import SERIES_KEYS
from millwatch.settings import LONG_MAX
from millwatch.workspace import materialize

_BUCKETS_PER_MINUTE = MINUTE // BUCKET_MILLIS


def find_similar_minutes(
    readings: DataFrame,
    inspections: DataFrame,
    verdict: str = "overheating",
    k: int = 5,
) -> DataFrame:
    """Find the ``k`` most similar minutes on other devices for each inspection with ``verdict``.

    A minute's *shape vector* is its six ten-second means, mean-centred to ignore the signal level.
    The search is exact, compares vectors of the same metric and reports Euclidean ``distance``.
    """
    matching_inspections = inspections.filter(col("verdict") == verdict)
    first_ts = col("start_ts") + col("step") * BUCKET_MILLIS
    spans = (
        matching_inspections.filter(col("start_ts") <= LONG_MAX - MINUTE)
        .withColumn("step", explode(lit(list(range(_BUCKETS_PER_MINUTE)))))
        .withColumns({"first_ts": first_ts, "last_ts": first_ts + (BUCKET_MILLIS - 1)})
        .select(*SERIES_KEYS, "inspection_id", "step", "first_ts", "last_ts")
    )
    span_summaries = summarize_spans(readings, spans, SERIES_KEYS, BUCKET_MILLIS)
    query_vectors = materialize(
        _build_shape_vectors(
            span_summaries.withColumn("mean", col("summary.mean")), "inspection_id"
        )
    )
    buckets = bucket_means(
        prefilter(readings, matching_inspections, ["metric"])
    ).withColumns(
        {
            "minute_ts": floor_to(col("bucket_ts"), MINUTE),
            "step": pmod(
                floor_div(col("bucket_ts"), BUCKET_MILLIS), lit(_BUCKETS_PER_MINUTE)
            ),
        }
    )
    candidate_vectors = _build_shape_vectors(buckets, "minute_ts")
    return find_nearest_neighbours(query_vectors, candidate_vectors, k).toDF(
        "inspection_id", "position", "device_id", "minute_ts", "distance"
    )


def _build_shape_vectors(buckets: DataFrame, id_column: str) -> DataFrame:
    """Pivot ``step`` and ``mean`` rows into a mean-centred ``vector``, dropping incomplete ones."""
    means = [
        F.max(when(col("step") == i, col("mean"))) for i in range(_BUCKETS_PER_MINUTE)
    ]
    # Subtract the first bucket's mean so that a constant minute is exactly zero at any level.
    deltas = [mean - means[0] for mean in means]
    mean_delta = reduce(operator.add, deltas) / _BUCKETS_PER_MINUTE
    return (
        buckets.groupBy("metric", "device_id", id_column)
        .agg(array(*(delta - mean_delta for delta in deltas)))
        .toDF("kind", "owner", "id", "vector")
        .filter(forall("vector", is_finite))
    )
