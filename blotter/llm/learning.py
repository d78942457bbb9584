"""Shared classifier utilities: size-bounded training samples and lightweight optimizers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, shiftrightunsigned, xxhash64


def bounded_sample(
    df: DataFrame, key_cols: list[str], cost: Column, budget: int
) -> DataFrame:
    """Return a deterministic random sample of rows whose total ``cost`` is at most ``budget``.

    Rows are hashed by key into about 4,000 buckets, each 1% larger than the previous one. Buckets
    are included in order while they fit the budget, so all rows are returned if their total fits.
    """
    bucket = floor(64 * log2(shiftrightunsigned(xxhash64(*key_cols), 2) + 1))
    max_bucket = -1
    for bucket_id, bucket_cost in sorted(df.groupBy(bucket).agg(F.sum(cost)).collect()):
        if (budget := budget - bucket_cost) < 0:
            break
        max_bucket = bucket_id
    return df.filter(bucket <= max_bucket)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on a few dense features, with a unit-variance Gaussian prior.

    Updates use a fixed upper bound on the Hessian (Boehning and Lindsay), so every step improves
    the objective.
    """
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior_mean)))
    weights = prior_mean.astype(float)
    while True:
        step = inverse_hessian @ (
            features.T @ (labels - sigmoid(features @ weights)) + prior_mean - weights
        )
        weights += step
        if np.abs(step).max() < 1e-5:
            return weights


class Adagrad:
    """AdaGrad optimizer for hashed features, with per-feature learning rate decay (Duchi et al.).

    Attributes:
        evidence: Sum of squared gradients for each feature.
    """

    def __init__(self, size: int, rate: float) -> None:
        self.weights, self.evidence = np.zeros((2, size), np.float32)
        self._rate = rate

    def step(self, features: np.ndarray, residuals: np.ndarray) -> None:
        """Update the weights of each row's features from its residual (label minus prediction)."""
        feature_ids, inverse_indices = np.unique(features, return_inverse=True)
        gradient = np.bincount(
            inverse_indices.ravel(), np.repeat(residuals, features.shape[1])
        )
        self.evidence[feature_ids] += gradient**2
        self.weights[feature_ids] += (
            self._rate * gradient / np.sqrt(1 + self.evidence[feature_ids])
        )
