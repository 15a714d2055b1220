"""Ordinary least squares regression from precomputed moments.

MLlib's solver cannot merge fits and has no well-defined solution for collinear inputs, such as port
and switch on a small network. This solver returns the minimum-norm standardized weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.models.design import FEATURES, INPUTS, TARGET
from portpulse.models.moments import Moments
from portpulse.models.scaling import Scaler
from portpulse.sources.local import create_local_df

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-10
_R2_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per standardized input."""

    scaler: Scaler
    intercept: float
    weights: list[float]

    def slopes(self) -> list[float]:
        """Return the coefficients of the unscaled inputs."""
        return np.divide(self.weights, self.scaler.spread).tolist()

    def value_at(self, point: Sequence[float]) -> float:
        """Return the prediction for a single row of unscaled inputs."""
        return self.intercept + float(
            np.dot(
                self.slopes(), np.subtract(point, self.scaler.low) - self.scaler.excess
            )
        )

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        terms = (
            weight * value
            for weight, value in zip(self.weights, self.scaler.scaled(), strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn("prediction", self.prediction())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as ``term, weight, n_train`` rows. Assumes the five default inputs."""
        terms = zip(
            ("intercept", *FEATURES), (self.intercept, *self.weights), strict=True
        )
        rows = [(term, weight, self.scaler.n_train) for term, weight in terms]
        return create_local_df(
            spark, rows, "term STRING, weight DOUBLE, n_train BIGINT"
        )


def fit_least_squares(
    moments: Moments, inputs: Sequence[str] = INPUTS, target: str = TARGET
) -> LinearModel:
    """Regress ``target`` on ``inputs`` by solving the normal equations."""
    scaler = Scaler.from_moments(moments.select(inputs))
    joint_moments = moments.select([*inputs, target])
    scales = np.array([*scaler.spread, 1.0])
    scaled_cov = joint_moments.covariance / np.outer(scales, scales)
    weights = (
        np.linalg.pinv(
            scaled_cov[:-1, :-1], rcond=_COLLINEARITY_TOLERANCE, hermitian=True
        )
        @ scaled_cov[:-1, -1]
    )
    has_variance = np.diag(scaled_cov)[:-1] > 0
    return LinearModel(
        scaler,
        float(joint_moments.mean[-1]),
        np.where(has_variance, weights, 0.0).tolist(),
    )


def fit_linear(train: DataFrame) -> LinearModel:
    """Fit ordinary least squares with an intercept in a single pass."""
    return fit_least_squares(Moments.of(train))


def _compute_r2(moments: Moments, inputs: Sequence[str]) -> float:
    model = fit_least_squares(moments, inputs)
    *target_covariances, variance = moments.select([*inputs, TARGET]).covariance[-1]
    return (
        float(np.dot(model.slopes(), target_covariances) / variance)
        if variance
        else 1.0
    )


def forward_selection(df: DataFrame) -> DataFrame:
    """Greedily add the input that improves R-squared most at each step. All 15 fits share one pass over the data."""
    moments = Moments.of(df)
    selected: list[str] = []
    steps, best_r2 = [], 0.0
    for step in range(1, len(INPUTS) + 1):
        scores = {
            name: _compute_r2(moments, [*selected, name])
            for name in INPUTS
            if name not in selected
        }
        best_input = next(
            name
            for name, score in scores.items()
            if score >= max(scores.values()) - _R2_TIE_TOLERANCE
        )
        selected.append(best_input)
        best_r2 = max(best_r2, min(scores[best_input], 1.0))
        steps.append((step, FEATURES[INPUTS.index(best_input)], best_r2))
    return create_local_df(
        df.sparkSession, steps, "step INT, feature STRING, r2 DOUBLE"
    )
