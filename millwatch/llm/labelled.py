"""Shared classifier utilities: label sampling, smoothed log-odds and calibration."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod, xxhash64

# One in this many labelled documents is held out from the training counts for calibration.
_CALIBRATION_PERIOD = 5
_NEWTON_STEPS = 100

Counts = TypeVar("Counts", Column, np.ndarray)


def sample_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label`` by hash, with a broadcast hint.

    Rows with a null id or a label other than 0 or 1 are ignored. A document with conflicting labels
    gets label 1.
    """
    label = col(column).try_cast("int")
    valid = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    bucket = pmod(xxhash64("doc_id"), lit(max(valid.count(), 1)))
    sampled = (
        valid.filter(bucket < max_rows)
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    return broadcast(sampled.orderBy(bucket, "doc_id").limit(max_rows))


def is_calibration_row(key: Column | str) -> Column:
    """Return whether labelled rows with this key are held out for calibration."""
    return pmod(xxhash64(key, lit("calibration")), lit(_CALIBRATION_PERIOD)) == 0


def smoothed_odds(
    n_pos: Counts, n_neg: Counts, pos_rate: Counts | float, prior: float
) -> Counts:
    """Return a term's smoothed likelihood ratio of label 1 to label 0, from its per-label counts.

    The Dirichlet prior adds ``prior`` pseudo-counts to every term, split by ``pos_rate``, the
    fraction of all occurrences that have label 1. Rare terms therefore have odds near 1.
    """
    return (n_pos / pos_rate + prior) / (n_neg / (1 - pos_rate) + prior)


class LogisticModel(NamedTuple):
    """A logistic regression model over a small number of scores."""

    intercept: float
    slopes: tuple[float, ...]

    def logit(self, scores: Sequence[Column]) -> Column:
        """Return the log-odds of label 1."""
        terms = (
            slope * score for slope, score in zip(self.slopes, scores, strict=True)
        )
        return sum(terms, lit(self.intercept))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def fit_logistic(
    scores: np.ndarray, labels: np.ndarray, prior: LogisticModel, penalty: float = 0.1
) -> LogisticModel:
    """Fit Platt scaling on the columns of ``scores``, smoothing ``labels`` by their class counts.

    The L2 ``penalty`` regularizes the fit towards ``prior``, which is the result for empty input.
    """
    design = np.column_stack([np.ones(len(labels)), scores])
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    weights = prior_weights = np.array([prior.intercept, *prior.slopes])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        log_loss = np.logaddexp(0, logits) - targets * logits
        return log_loss.sum() + penalty / 2 * np.square(candidate - prior_weights).sum()

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - targets) + penalty * (weights - prior_weights)
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))
