"""Cumulative-link ordinal regression on sparse inputs: P(grade > k) = sigmoid(inputs . weights - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from portpulse.llm.boosting import sigmoid

_LBFGS_HISTORY_SIZE = 10
_RELATIVE_TOLERANCE = 1e-8
# A weak prior on the first threshold and the log gaps keeps them finite when a grade has no training examples.
_THRESHOLD_PENALTY = 1e-2


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


class OrdinalModel(NamedTuple):
    """An ordinal model with one shared ``weights`` vector and increasing ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, inputs: SparseMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and k = 0, 1, and so on. Each row sums to its expected grade."""
        return sigmoid(inputs.times(self.weights)[:, None] - self.thresholds)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until ``objective``, which returns (value, gradient), stops improving."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(np.abs(step).max(), 1)
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while not (trial := objective(params + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if value - trial[0] <= _RELATIVE_TOLERANCE * max(value, 1):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial


def fit_ordinal(
    inputs: SparseMatrix, grades: np.ndarray, n_grades: int, prior_stddev: np.ndarray
) -> OrdinalModel:
    """Fit the MAP model for zero-based ``grades``, with a normal prior of scale ``prior_stddev`` on each weight.

    The thresholds are parameterized as the first threshold plus positive gaps, so they are ordered by construction.
    """
    n_weights = len(prior_stddev)

    def build_model(params: np.ndarray) -> OrdinalModel:
        first_threshold = params[n_weights]
        gaps = np.logaddexp(0, params[n_weights + 1 :])
        return OrdinalModel(
            params[:n_weights] * prior_stddev, np.cumsum([first_threshold, *gaps])
        )

    penalty = np.concatenate(
        [np.ones(n_weights), np.full(n_grades - 1, _THRESHOLD_PENALTY)]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = inputs.times(model.weights)
        cutpoints = np.array([-np.inf, *model.thresholds, np.inf])
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) as sigmoid(upper) * sigmoid(-lower) * width to avoid cancellation.
        width = np.maximum(-np.expm1(lower - upper), np.finfo(float).tiny)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
        grad_lower = sigmoid(lower) + 1 / width - 1
        grad_upper = 1 - 1 / width - sigmoid(-upper)
        grad_score = sigmoid(-upper) - sigmoid(lower)
        grad_weight = (
            np.bincount(
                inputs.columns, inputs.values * grad_score[inputs.rows], n_weights
            )
            * prior_stddev
        )
        grad_threshold = (
            np.bincount(grades, grad_upper, n_grades)[:-1]
            + np.bincount(grades, grad_lower, n_grades)[1:]
        )
        grad_gap = np.cumsum(grad_threshold[::-1])[::-1] * np.append(
            1, sigmoid(params[n_weights + 1 :])
        )
        return (
            loss + penalty @ params**2 / 2,
            np.concatenate([grad_weight, grad_gap]) + penalty * params,
        )

    return build_model(_minimize_lbfgs(objective, np.zeros(n_weights + n_grades - 1)))
