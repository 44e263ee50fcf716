"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr

from millwatch.models import forecast, overheat_risk
from millwatch.plans import learning
from millwatch.plans.dataset import ReadingsDataset
from tests import awkward
from tests.checking import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    to_tuples,
)


@pytest.fixture
def recorded(data_root):
    return str(data_root / "sf0.01")


def run_twice(query, spark, data_dir) -> pd.DataFrame:
    """Return the query result, asserting that it is the same with different parallelism."""
    first = query(spark, data_dir).toArrow()
    small_session = spark.newSession()
    small_session.conf.set("spark.sql.shuffle.partitions", 3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "defaultParallelism", 3)
        second = query(small_session, data_dir).toArrow()
    assert_same_rows(to_tuples(first), to_tuples(second))
    return first.to_pandas()


def test_fault_classifier_matches_technician_labels(spark, recorded):
    pdf = run_twice(learning.classify_faults, spark, recorded).dropna()
    assert (pdf["predicted"] == pdf["verdict"]).mean() >= 0.8


def test_overheat_risk_meets_minimum_roc_auc(spark, recorded):
    pdf = run_twice(learning.predict_overheat, spark, recorded)
    positives = pdf["overheats"].sum()
    negatives = (~pdf["overheats"]).sum()
    area_under_roc = (
        pdf["risk"].rank()[pdf["overheats"]].mean() - (positives + 1) / 2
    ) / negatives
    assert area_under_roc >= 0.85


def test_forecast_outperforms_naive_baseline(spark, recorded):
    pdf = run_twice(learning.forecast_temperature, spark, recorded)
    model_error, baseline_error = (
        (pdf[c] - pdf["actual"]).abs().clip(upper=20).mean()
        for c in ("forecast", "previous")
    )
    assert model_error <= 0.9 * baseline_error


def test_clustering_converges_to_compact_clusters(spark, recorded):
    pdf = run_twice(learning.cluster_behaviours, spark, recorded)
    points = pdf[["level", "spread", "trend"]]
    centroids = points.groupby(pdf["cluster"]).mean()
    sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (sq_dists.argmin(axis=1) == pdf["cluster"]).mean() >= 0.97
    assert (
        sq_dists[np.arange(len(pdf)), pdf["cluster"]].mean()
        <= 0.5 * points.var(ddof=0).sum()
    )


@pytest.mark.parametrize(
    ("query", "examples", "output", "valid"),
    [
        (
            learning.classify_faults,
            "held_out_inspections",
            "predicted",
            "predicted IS NOT NULL",
        ),
        (
            learning.predict_overheat,
            "overheat_examples",
            "risk",
            "risk BETWEEN 0 AND 1",
        ),
        (
            learning.forecast_temperature,
            "forecast_targets",
            "forecast",
            "abs(forecast) < 1e308D",
        ),
        (
            learning.cluster_behaviours,
            "minute_traits",
            "cluster",
            "cluster BETWEEN 0 AND 5",
        ),
    ],
)
def test_every_example_gets_a_valid_output(
    spark, awkward_dir, query, examples, output, valid
):
    valid_df = query(spark, awkward_dir).where(valid)
    assert_same_table(valid_df.drop(output), run_reference_sql(examples, awkward_dir))


@pytest.mark.parametrize(
    ("examples", "future", "known"),
    [
        (overheat_risk.examples, "seq > 9000", "seq <= 9000"),
        (
            forecast.examples,
            f"ts >= {awkward.START_TS + 200_000}",
            f"bucket_ts <= {awkward.START_TS + 200_000}",
        ),
    ],
)
def test_features_do_not_leak_future_data(spark, awkward_dir, examples, future, known):
    def collect_features(readings):
        return to_tuples(
            examples(readings)
            .where(known)
            .select("device_id", vector_to_array(col("features")))
        )

    readings = ReadingsDataset(spark, awkward_dir).clean
    perturbed_df = readings.withColumn(
        "value", expr(f"IF({future}, value + 50, value)")
    )
    assert_same_rows(collect_features(perturbed_df), collect_features(readings))
