"""Fleet-wide model that forecasts each machine's mean temperature over the next ten seconds."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, col, lit, max_by, struct, when

from millwatch.functions import moments
from millwatch.functions.times import floor_to
from millwatch.models.training import (
    clamp,
    feature_vector,
    round_to_precision,
    prepare_training_set,
)
from millwatch.operators.signals import BUCKET_MILLIS
from millwatch.schemas import TEMPERATURE

# Maximum plausible temperature change per bucket, in degrees. Larger steps are spikes or error
# codes, and are clamped so they do not distort the least-squares fit.
_MAX_STEP = 8.0
_NOISE_STEP = 1.5


def examples(readings: DataFrame) -> DataFrame:
    """Build one example for each bucket that directly follows three consecutive buckets.

    ``actual`` is the bucket's mean and ``previous`` is the prior bucket's. Features use earlier
    buckets only. They are offsets from ``anchor``, an estimate of the latest level that is robust
    to a single outlier.
    """
    time_window = Window.partitionBy("device_id").orderBy("bucket_ts")
    summary = col("summary")
    count = col("summary.count")
    trimmed_mean = (summary["mean"] * count - summary["min"] - summary["max"]) / (
        count - 2
    )
    buckets = (
        readings.filter(col("metric") == TEMPERATURE)
        .groupBy("device_id", floor_to(col("ts"), BUCKET_MILLIS).alias("bucket_ts"))
        .agg(
            moments.summarize("value").alias("summary"),
            max_by("value", struct("ts", "seq")).alias("last"),
        )
        .withColumn("actual", summary["mean"])
        .withColumn("trimmed", when(count > 2, trimmed_mean).otherwise(summary["mean"]))
    )
    lagged = {
        f"level{lag}": F.lag("trimmed", lag).over(time_window) for lag in (1, 2, 3)
    }
    lagged["previous"] = F.lag("actual").over(time_window)
    lagged["latest"] = F.lag("last").over(time_window)
    lagged["since"] = F.lag("bucket_ts", 3).over(time_window)

    level1, level2, level3, latest = (
        col(c) for c in ("level1", "level2", "level3", "latest")
    )
    median = array_sort(array(level1, level2, latest))[1]
    anchor = when(F.abs(level1 - latest) > _MAX_STEP, median).otherwise(level1)
    offsets = [latest - col("anchor"), col("anchor") - level2, level2 - level3]
    features = [
        when(F.abs(offset) <= 2 * _MAX_STEP, clamp(offset, limit))
        for offset in offsets
        for limit in (_NOISE_STEP, _MAX_STEP)
    ]
    return (
        buckets.withColumns(lagged)
        .filter(col("bucket_ts") - col("since") == 3 * BUCKET_MILLIS)
        .withColumn("anchor", clamp(anchor, 1e300))
        .withColumn("features", feature_vector(features))
        .select("device_id", "bucket_ts", "actual", "previous", "anchor", "features")
    )


def fit(train_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression of the next step on `examples`. Return None for empty input."""
    label = round_to_precision(clamp(col("actual") - col("anchor"), _MAX_STEP)).alias(
        "label"
    )
    key_cols = ["device_id", "bucket_ts"]
    training_set = prepare_training_set(
        train_df.select(*key_cols, "features", label), key_cols
    )
    return training_set and LinearRegression(solver="normal", regParam=0.01).fit(
        training_set
    )


def predict(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add ``forecast`` to `examples`. Without a model, assume the temperature does not change."""
    predictions = (
        model.transform(df) if model else df.withColumn("prediction", lit(0.0))
    )
    forecast = round_to_precision(col("anchor") + col("prediction"))
    return predictions.select(*df.columns, forecast.alias("forecast"))
