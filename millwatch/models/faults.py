"""Fault classification for intervals of readings, trained on technicians' verdicts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from millwatch.functions.numbers import EPSILON
from millwatch.functions.times import SECOND, floor_to
from millwatch.models.training import SEED, feature_vector, prepare_training_set
from millwatch.primitives.joins import join_aggregates, prefilter
from millwatch.primitives.spans import join_within
from millwatch.schemas import SERIES_KEYS, TEMPERATURE

_INTERVAL_KEY = [*SERIES_KEYS, "start_ts", "end_ts"]
_BUCKET_MILLIS = 5 * SECOND
# A bucket is a spike if it exceeds the level by more than this multiple of the series' noise.
_JUMP_THRESHOLD = 8.0


def examples(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add ``features`` for each inspection's interval, computed relative to its full series."""
    aggregates = _feature_aggregates()
    buckets = _decompose_buckets(prefilter(readings, inspections, SERIES_KEYS))
    interval_features = (
        join_within(buckets, inspections.select(*_INTERVAL_KEY).distinct(), SERIES_KEYS)
        .groupBy(*_INTERVAL_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    # Intervals without readings have null aggregates, which feature_vector fills with zeros.
    features = feature_vector(map(col, aggregates))
    joined = join_aggregates(inspections, interval_features, _INTERVAL_KEY, "left")
    return joined.select(*inspections.columns, features.alias("features"))


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a random forest on `examples` labelled with a verdict. Return None for empty input."""
    training_set = prepare_training_set(train_df, ["inspection_id"])
    if training_set is None:
        return None
    indexer = StringIndexer(inputCol="verdict", outputCol="label").fit(training_set)
    classifier = RandomForestClassifier(numTrees=40, maxDepth=7, seed=SEED)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return Pipeline(stages=[indexer, classifier, decoder]).fit(training_set)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` verdict to `examples`, or null if there is no model."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("string"))
    predictions = model.transform(df.withColumnRenamed("verdict", "withheld"))
    return predictions.withColumnRenamed("withheld", "verdict").select(
        *df.columns, "predicted"
    )


def _feature_aggregates() -> dict[str, Column]:
    """Return per-interval aggregates over `_decompose_buckets`, mostly scaled by series noise."""
    level = col("level")
    step = col("step")
    noise = F.max("noise")
    start = col("start_ts").cast("double")
    end = col("end_ts").cast("double")
    offset = median(level) - F.max("usual_level")
    residual = (col("high") - level) / col("noise")
    return {
        "coverage": F.sum("usual_gap") / (end - start),
        "silent_edge": greatest(F.min("ts") - start, end - F.max("ts")) / (end - start),
        "frozen_share": avg((step == 0).cast("int")),
        "heat": when(col("metric") == TEMPERATURE, offset),
        "offset": offset / noise,
        "typical_step": median(step) / noise,
        "largest_shift": F.max("shift") / noise,
        "abruptness": try_divide(F.max("shift"), F.sum("shift")),
        "spikes": count_if(residual > _JUMP_THRESHOLD),
        "highest_spike": F.max(residual),
        "net_change": F.abs(max_by(level, "ts") - min_by(level, "ts")) / noise,
        "range": (F.max(level) - F.min(level)) / noise,
    }


def _decompose_buckets(readings: DataFrame) -> DataFrame:
    """Decompose each series' five-second maxima into a level and the variation around it.

    ``level`` is a three-bucket rolling median, which tracks a sustained ``shift`` but ignores
    isolated spikes.
    """
    time_window = Window.partitionBy(*SERIES_KEYS).orderBy("ts")
    high = col("high")
    series_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def approx_median(value: Column | str) -> Column:
        # The sketch has a fixed size and is deterministic because its input is ordered.
        return percentile_approx(value, 0.5).over(series_window)

    prev_high, next_high = (
        coalesce(lag(high, n).over(time_window), high) for n in (1, -1)
    )
    bucket_cols = {
        "level": sort_array(array(prev_high, high, next_high))[1],
        "step": F.abs(high - lag(high).over(time_window)),
        "gap": col("ts") - lag("ts").over(time_window),
    }
    nonzero_step = when(col("step") > EPSILON, col("step"))
    baseline_cols = {
        "shift": F.abs(col("level") - lag("level").over(time_window)),
        "usual_level": approx_median("level"),
        "usual_gap": approx_median("gap").cast("double"),
        "noise": coalesce(approx_median(nonzero_step), lit(1.0)),
    }
    return (
        readings.groupBy(*SERIES_KEYS, floor_to(col("ts"), _BUCKET_MILLIS).alias("ts"))
        .agg(F.max("value").alias("high"))
        .withColumns(bucket_cols)
        .withColumns(baseline_cols)
    )
