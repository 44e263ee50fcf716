"""Unsupervised clustering of per-minute sensor behaviour, such as steady, rising or erratic."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit

from millwatch.functions import moments
from millwatch.functions.numbers import EPSILON
from millwatch.models.training import SEED, feature_vector, prepare_training_set
from millwatch.operators.signals import summarize_by_minute
from millwatch.schemas import SERIES_KEYS

_MINUTE = (*SERIES_KEYS, "minute_ts")
_FEATURE_COLUMNS = ("level", "spread", "trend")


def minute_traits(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute per-minute level, spread and trend, scaled by the series' standard deviation.

    Scaling makes the features comparable across sensors. Constant series are excluded.
    """
    minute_stats = col("moments")
    series_stats = col("overall")
    series_std = moments.std_dev("overall")
    minutes = moments.with_merged_summaries(
        summarize_by_minute(readings),
        "overall",
        "moments",
        Window.partitionBy(*SERIES_KEYS),
    )
    return minutes.filter(
        (series_std > EPSILON) & (minute_stats["count"] >= min_readings)
    ).select(
        *_MINUTE,
        ((minute_stats["mean"] - series_stats["mean"]) / series_std).alias("level"),
        (moments.std_dev("moments") / series_std).alias("spread"),
        ((col("last.value") - col("first.value")) / series_std).alias("trend"),
    )


def fit(features_df: DataFrame, n_clusters: int = 6) -> KMeansModel | None:
    """Fit k-means on the output of `minute_traits`. Return None for empty input."""
    training_set = prepare_training_set(_with_features(features_df), _MINUTE)
    return training_set and KMeans(k=n_clusters, maxIter=40, tol=0.01, seed=SEED).fit(
        training_set
    )


def assign(model: KMeansModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``cluster``, the nearest centroid's index in sorted order, to the minute features."""
    if model is None:
        return features_df.withColumn("cluster", lit(0))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(_with_features(features_df))
    return predictions.select(
        *features_df.columns, ranks[col("prediction")].alias("cluster")
    )


def _with_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn(
        "features", feature_vector(map(col, _FEATURE_COLUMNS))
    )
