"""Queries that fit, save and reload models, then apply them to unseen data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.models import behaviours, faults, forecast, overheat_risk, per_machine
from millwatch.models.training import save_and_reload
from millwatch.plans.dataset import ReadingsDataset, table
from millwatch.sources.tables import write_table
from millwatch.workspace import materialize, new_work_folder


def learn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-series thresholds on the dataset's first half and evaluate them on the second."""
    dataset = ReadingsDataset(spark, data_dir)
    is_train = col("arrival_ts") < dataset.halfway
    limits = per_machine.fit_limits(dataset.clean.filter(is_train))
    saved_limits = write_table(limits, new_work_folder(spark, "limits"))
    return per_machine.compare_limits(saved_limits, dataset.clean.filter(~is_train))


def virtual_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit virtual temperature probes on the dataset's first half and evaluate on the second."""
    dataset = ReadingsDataset(spark, data_dir)
    points = materialize(per_machine.build_operating_points(dataset.clean))
    is_train = col("bucket_ts") < dataset.halfway
    probes = per_machine.fit_virtual_probes(points.filter(is_train))
    saved_probes = write_table(probes, new_work_folder(spark, "virtual-probes"))
    return per_machine.evaluate_virtual_probes(saved_probes, points.filter(~is_train))


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a machine's sensor readings deviate from their usual correlation."""
    return per_machine.detect_multivariate_anomalies(
        ReadingsDataset(spark, data_dir).clean
    )


def classify_faults(
    spark: SparkSession, data_dir: str, hold_out_every: int = 4
) -> DataFrame:
    """Train a fault classifier and predict verdicts for unreviewed and held-out inspections."""
    inspections = table(spark, data_dir, "inspections")
    examples = materialize(
        faults.examples(ReadingsDataset(spark, data_dir).clean, inspections)
    )
    is_train = col("verdict").isNotNull() & (col("inspection_id") % hold_out_every != 0)
    model = save_and_reload(
        faults.fit(examples.filter(is_train)), new_work_folder(spark, "fault-model")
    )
    predictions = faults.predict(model, examples.filter(~is_train))
    return predictions.select("inspection_id", "verdict", "predicted")


def predict_overheat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first half and score overheat risk per temperature reading in the second."""
    dataset = ReadingsDataset(spark, data_dir)
    is_train = col("arrival_ts") < dataset.halfway
    fitted_model = overheat_risk.fit(
        overheat_risk.examples(dataset.clean.filter(is_train))
    )
    model = save_and_reload(fitted_model, new_work_folder(spark, "risk-model"))
    test_examples = overheat_risk.examples(dataset.clean).filter(~is_train)
    return overheat_risk.predict(model, test_examples).select(
        "seq", "device_id", "overheats", "risk"
    )


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first half and forecast temperature per ten-second bucket in the second."""
    dataset = ReadingsDataset(spark, data_dir)
    examples = materialize(forecast.examples(dataset.clean))
    is_train = col("bucket_ts") < dataset.halfway
    fitted_model = forecast.fit(examples.filter(is_train))
    model = save_and_reload(fitted_model, new_work_folder(spark, "forecast-model"))
    return forecast.predict(model, examples.filter(~is_train)).drop(
        "anchor", "features"
    )


def cluster_behaviours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each minute of each series to one of six behaviour clusters."""
    features = materialize(
        behaviours.minute_traits(ReadingsDataset(spark, data_dir).clean)
    )
    model = save_and_reload(
        behaviours.fit(features), new_work_folder(spark, "behaviour-model")
    )
    return behaviours.assign(model, features)
