"""Predict the risk that a machine within its temperature limit will soon raise OVERHEAT."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, least, lit, struct, when, zeroifnull

from millwatch.functions.numbers import floor_div
from millwatch.functions.times import SECOND
from millwatch.models.training import (
    SEED,
    clamp,
    feature_vector,
    round_to_precision,
    prepare_training_set,
)
from millwatch.operators.series import by_arrival, with_run_lengths
from millwatch.primitives import scans
from millwatch.schemas import TEMPERATURE
from millwatch.settings import DEFAULT_SETTINGS, DetectorSettings

# Readings further than this from the threshold are error codes, so their margin is clamped.
_MAX_MARGIN = 50.0
_SHORT_MILLIS = 5 * SECOND
_LONG_MILLIS = 30 * SECOND


def examples(
    readings: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    horizon_millis: int = 30 * SECOND,
) -> DataFrame:
    """Build ``features`` and an ``overheats`` label for each temperature reading within the limit.

    Features have no lookahead: they use only the last two readings and recent trailing means.
    The label is true if a reading that arrives within the horizon raises the alert.
    """
    margin = col("margin")
    arrival = col("arrival_ts")
    temperatures = readings.filter(col("metric") == TEMPERATURE).withColumn(
        "margin", clamp(col("value") - settings.overheat_threshold, _MAX_MARGIN)
    )
    history = by_arrival(temperatures).scan(
        position=scans.row_number(),
        total=scans.running_sum(margin),
        before=scans.lag(struct(margin, arrival)),
    )
    raises_alert = col("breach_run") == settings.overheat_consecutive
    labelled = with_run_lengths(history, breach_run=margin > 0).scan(
        next_alert=scans.remaining_min(when(raises_alert, arrival)),
        **_boundary_total_scans(_SHORT_MILLIS),
        **_boundary_total_scans(_LONG_MILLIS),
    )
    # The minimum of two consecutive readings separates a sustained rise from an isolated spike.
    sustained = least(margin, "before.margin")
    short_avg = col("short")
    long_avg = col("long")
    features = [
        margin,
        sustained,
        short_avg,
        sustained - short_avg,
        sustained - long_avg,
        short_avg - long_avg,
    ]
    overheats = (col("next_alert") - arrival <= horizon_millis).eqNullSafe(True)
    return (
        labelled.rows.filter(margin <= 0)
        .withColumns(
            {"short": _recent_mean(_SHORT_MILLIS), "long": _recent_mean(_LONG_MILLIS)}
        )
        .withColumns({"overheats": overheats, "features": feature_vector(features)})
        .select("seq", "device_id", "arrival_ts", "overheats", "features")
    )


def _boundary_total_scans(span: int) -> dict[str, scans.Scan]:
    """Build scans for the running totals at the latest even and odd multiples of ``span``."""
    totals = expr("struct(position - 1 AS position, total - margin AS total)")
    boundary_scans = {}
    for parity in (0, 1):
        bucket, prev_bucket = (
            floor_div(col(name) - parity * span, 2 * span)
            for name in ("arrival_ts", "before.arrival_ts")
        )
        boundary_scans[f"at_{span}_{parity}"] = scans.running_last(
            when(~bucket.eqNullSafe(prev_bucket), totals)
        )
    return boundary_scans


def _recent_mean(span: int) -> Column:
    """Average the margin since the older `_boundary_total_scans` boundary, one to two spans ago."""
    boundary = least(f"at_{span}_0", f"at_{span}_1")
    return (col("total") - boundary["total"]) / (col("position") - boundary["position"])


def fit(train_df: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a small random forest on `examples`. Return None for empty input."""
    label = col("overheats").cast("double").alias("label")
    training_set = prepare_training_set(
        train_df.select("seq", "features", label), ["seq"]
    )
    classifier = RandomForestClassifier(
        numTrees=10, maxDepth=5, maxBins=64, minInstancesPerNode=20, seed=SEED
    )
    return training_set and classifier.fit(training_set)


def predict(model: RandomForestClassificationModel | None, df: DataFrame) -> DataFrame:
    """Add ``risk``, the overheat probability, to `examples`. Without a model, the risk is 0."""
    if model is None:
        return df.withColumn("risk", lit(0.0))
    risk = zeroifnull(get(vector_to_array(col("probability")), 1))
    return model.transform(df).select(
        *df.columns, round_to_precision(risk).alias("risk")
    )
