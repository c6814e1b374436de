"""L2-regularised (ridge) logistic regression, fitted on a small sample and applied as a Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, tanh, zip_with

MAX_NEWTON_STEPS = 50
TOLERANCE = 1e-8

# Prevents a feature with near-zero variance in the training sample from dominating the score of an outlier document.
MIN_FEATURE_SCALE = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A binary classifier that models log odds as a linear function of the features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LogisticModel:
        """Fit by Newton's method on standardised features. The penalty keeps the result finite even with one class."""
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
        design_matrix = np.column_stack(
            [(features - mean) / scale, np.ones(len(labels))]
        )
        coefs = np.zeros(design_matrix.shape[1])
        for _ in range(MAX_NEWTON_STEPS):
            probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + l2_penalty * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + l2_penalty * coefs
            )
            coefs -= step
            if np.abs(step).max() < TOLERANCE:
                break
        weights = coefs[:-1] / scale
        return cls(weights, float(coefs[-1] - weights @ mean))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy of this model calibrated on held-out data with Platt scaling (Platt, 1999)."""
        calibrator = LogisticModel.fit(self.log_odds(features)[:, None], labels)
        (slope,) = calibrator.weights
        return LogisticModel(
            slope * self.weights, float(slope * self.intercept + calibrator.intercept)
        )

    def expression(self, features: Column) -> Column:
        """Build a Spark expression that computes `log_odds` for an array column of features."""
        terms = zip_with(
            features, lit(self.weights), lambda feature, weight: feature * weight
        )
        return aggregate(terms, lit(self.intercept), lambda total, term: total + term)


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability, using the tanh form of the sigmoid to avoid overflow."""
    return (1 + tanh(log_odds / 2)) / 2
