"""Small per-series and per-machine models, each fitted by aggregation and stored as one row."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    expr,
    isnan,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
)

from millwatch.functions.numbers import EPSILON
from millwatch.operators.signals import pivot_bucket_means
from millwatch.primitives.quantiles import with_median_and_mad
from millwatch.primitives.slices import SkewProfile
from millwatch.schemas import CURRENT, SERIES_KEYS, TEMPERATURE, VIBRATION
from millwatch.settings import DEFAULT_SETTINGS

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_STD_DEV = 1.4826
# The 99th percentile of the chi-squared distribution with three degrees of freedom.
_OUTLIER_DISTANCE = 11.34


def fit_limits(
    train_df: DataFrame, std_devs: float = 4.0, min_readings: int = 30
) -> DataFrame:
    """Fit an upper ``threshold`` per series, using median and MAD for robustness to past faults."""
    values = train_df.select(*SERIES_KEYS, "value", "seq")
    return (
        with_median_and_mad(
            values, SkewProfile.of(values, SERIES_KEYS), "value", unique="seq"
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("train_readings"),
            F.max("median").alias("centre"),
            F.max("mad").alias("mad"),
        )
        .filter(col("train_readings") >= min_readings)
        .withColumn(
            "threshold", col("centre") + std_devs * _MAD_TO_STD_DEV * col("mad")
        )
    )


def compare_limits(
    limits: DataFrame,
    test_df: DataFrame,
    fixed_limit: float = DEFAULT_SETTINGS.overheat_threshold,
) -> DataFrame:
    """Count each series' test readings above its learned threshold and above the fixed limit."""
    value = col("value")
    counts = {
        "test_readings": F.count("*"),
        "over_learned": count_if(value > col("threshold")),
        "over_fixed": count_if(value > fixed_limit),
    }
    test_counts = (
        SkewProfile.of(test_df, SERIES_KEYS)
        .join(test_df, limits.select(*SERIES_KEYS, "threshold"), unique="seq")
        .groupBy(*SERIES_KEYS)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return limits.join(test_counts, list(SERIES_KEYS), "left").fillna(0, list(counts))


def build_operating_points(readings: DataFrame) -> DataFrame:
    """Return the ten-second buckets in which a machine reported both current and temperature."""
    return pivot_bucket_means(readings, [CURRENT, TEMPERATURE])


def fit_virtual_probes(train_df: DataFrame, min_points: int = 10) -> DataFrame:
    """Regress temperature on current per machine by least squares over `build_operating_points`."""
    return (
        train_df.groupBy("device_id")
        .agg(
            F.count("*").alias("train_points"),
            regr_slope(TEMPERATURE, CURRENT).alias("slope"),
            regr_intercept(TEMPERATURE, CURRENT).alias("intercept"),
            stddev_pop(CURRENT).alias("spread"),
        )
        .filter((col("train_points") >= min_points) & (col("spread") > EPSILON))
        .drop("spread")
    )


def evaluate_virtual_probes(probes: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add each regression's RMSE on test data from `build_operating_points`."""
    error = col(TEMPERATURE) - col("intercept") - col("slope") * col(CURRENT)
    return (
        probes.join(test_df, "device_id", "left")
        .groupBy(*probes.columns)
        .agg(
            F.count(error).alias("test_points"),
            sqrt(avg(error * error)).alias("test_rmse"),
        )
    )


def detect_multivariate_anomalies(
    readings: DataFrame,
    min_score: float = _OUTLIER_DISTANCE,
    min_points: int = 20,
    ridge: float = 1e-4,
) -> DataFrame:
    """Return buckets where a machine's temperature, current and vibration are jointly anomalous.

    ``score`` is the squared Mahalanobis distance from the machine's own mean; ``ridge`` keeps the
    covariance matrix invertible when a sensor is stuck. Each machine has one point per ten seconds,
    regardless of its sampling rate.
    """
    axes = {"x": TEMPERATURE, "y": CURRENT, "z": VIBRATION}
    points = pivot_bucket_means(readings, list(axes.values()))
    device_window = Window.partitionBy("device_id")
    stats = {
        axis: col(metric) - avg(metric).over(device_window)
        for axis, metric in axes.items()
    }
    for axis_a, axis_b in combinations_with_replacement(axes, 2):
        covariance = covar_pop(axes[axis_a], axes[axis_b]).over(device_window)
        stats[axis_a + axis_b] = covariance + (ridge if axis_a == axis_b else 0.0)
    df = points.withColumns({**stats, "points": F.count("*").over(device_window)})
    # Decorrelate the axes (Gram-Schmidt) by regressing each one on the preceding axes.
    for residuals in (
        {
            "y": "y - xy / xx * x",
            "z": "z - xz / xx * x",
            "yy": f"greatest(yy - xy / xx * xy, {ridge}D)",
            "yz": "yz - xy / xx * xz",
            "zz": "zz - xz / xx * xz",
        },
        {"z": "z - yz / yy * y", "zz": f"greatest(zz - yz / yy * yz, {ridge}D)"},
    ):
        df = df.withColumns(
            {name: expr(formula) for name, formula in residuals.items()}
        )
    return (
        df.filter(col("points") >= min_points)
        .select(*points.columns, expr("x * x / xx + y * y / yy + z * z / zz AS score"))
        .filter((col("score") > min_score) & ~isnan("score"))
    )
