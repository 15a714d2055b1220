"""Brute-force, single-machine reference implementations of the models that share no code with the library's."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd

from portpulse.plans.shared_sql import (
    DATED_FEATURES_CTES,
    IS_TEST_EXPR,
    VALIDATED_LOG_CTES,
)
from tests.compare import run_sql

TERMS = ["intercept", "rx_rate_lag1", "tx_rate_lag1", "tx_rate", "port", "datapath"]

Predictor = Callable[[np.ndarray], np.ndarray]


def features(data_dir: str, source: str = DATED_FEATURES_CTES) -> pd.DataFrame:
    """Compute the feature rows with DuckDB, ordered by ``seq``."""
    return run_sql(
        data_dir,
        f"WITH {source} SELECT *, {IS_TEST_EXPR} AS is_test FROM features ORDER BY seq",
    ).to_pandas()


def inputs(df: pd.DataFrame) -> np.ndarray:
    return np.hstack(
        [np.log1p(df[TERMS[1:4]].to_numpy(float)), df[TERMS[4:]].to_numpy(float)]
    )


def target(df: pd.DataFrame) -> np.ndarray:
    return np.log1p(df.rx_rate.to_numpy(float))


def status(rx_rate: np.ndarray) -> list[str]:
    return np.select(
        [rx_rate < 500_000, rx_rate < 50_000_000], ["Normal", "High"], "Congested"
    ).tolist()


def r2(y: np.ndarray, y_pred: np.ndarray) -> float:
    if y.min() == y.max():
        return float(np.allclose(y, y_pred))
    return 1 - np.mean((y - y_pred) ** 2) / y.var()


def fit_scaling(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and standard deviation. Constant columns get a scale of 1."""
    has_variance = x.min(axis=0) < x.max(axis=0)
    return np.where(has_variance, x.mean(axis=0), x[0]), np.where(
        has_variance, x.std(axis=0), 1.0
    )


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, Predictor]:
    """Fit the intercept and minimum-norm weights on standardized features using SVD."""
    center, scale = fit_scaling(x)
    weights = np.linalg.lstsq((x - center) / scale, y - y.mean(), rcond=1e-9)[0]
    return (
        np.r_[y.mean(), weights],
        lambda x_new: y.mean() + (x_new - center) / scale @ weights,
    )


def fit_greedy_tree(x: np.ndarray, y: np.ndarray, depth: int) -> Predictor:
    """Fit a squared-error regression tree by trying every threshold of every feature."""
    best_gain, best_split = 1e-12, None
    for column in range(x.shape[1] if depth else 0):
        order = np.argsort(x[:, column])
        values = x[order, column]
        sums = np.cumsum(y[order] - y.mean())[:-1]
        sizes = np.arange(1, len(y))
        gains = np.where(
            values[:-1] < values[1:], sums**2 / sizes + sums**2 / sizes[::-1], 0
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (column, values[gains.argmax() :][:2].mean())
    if best_split is None:
        return lambda x_new: np.full(len(x_new), y.mean())
    column, threshold = best_split
    left_mask = x[:, column] <= threshold
    left, right = (
        fit_greedy_tree(x[mask], y[mask], depth - 1) for mask in (left_mask, ~left_mask)
    )

    def predict(x_new: np.ndarray) -> np.ndarray:
        is_left = x_new[:, column] <= threshold
        y_pred = np.empty(len(x_new))
        y_pred[is_left], y_pred[~is_left] = left(x_new[is_left]), right(x_new[~is_left])
        return y_pred

    return predict


def svr_objective(coefficients: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    """Evaluate the linear SVR objective (C=100, epsilon=0.01) on standardized ``x``."""
    center, scale = fit_scaling(x)
    errors = np.abs(y - coefficients[0] - (x - center) / scale @ coefficients[1:])
    return (
        coefficients[1:] @ coefficients[1:] / 2
        + 100 * np.maximum(errors - 0.01, 0).sum()
    )


def fit_linear_svr(
    x: np.ndarray, y: np.ndarray, max_iter: int = 1_500
) -> tuple[np.ndarray, Predictor]:
    """Minimize ``svr_objective`` with the ellipsoid method, which only requires subgradients."""
    center, scale = fit_scaling(x)
    design = np.column_stack([np.ones(len(y)), (x - center) / scale])
    n_dims = design.shape[1]
    coef = np.zeros(n_dims)
    axes = 100 * np.eye(n_dims)
    best_coef, best_objective = coef, np.inf
    for _ in range(max_iter):
        errors = design @ coef - y
        objective = (
            coef[1:] @ coef[1:] / 2 + 100 * np.maximum(np.abs(errors) - 0.01, 0).sum()
        )
        if objective < best_objective:
            best_coef, best_objective = coef, objective
        subgradient = axes.T @ (
            np.r_[0, coef[1:]]
            + 100 * (np.sign(errors) * (np.abs(errors) > 0.01)) @ design
        )
        if not subgradient.any():
            break
        direction = subgradient / np.linalg.norm(subgradient)
        coef = coef - axes @ direction / (n_dims + 1)
        expansion = n_dims / np.sqrt(n_dims**2 - 1)
        axes = expansion * axes + (n_dims / (n_dims + 1) - expansion) * np.outer(
            axes @ direction, direction
        )
    return (
        best_coef,
        lambda x_new: best_coef[0] + (x_new - center) / scale @ best_coef[1:],
    )


def logistic(x: np.ndarray, y: np.ndarray) -> Predictor:
    """Fit a logistic regression with damped Newton steps, minimizing summed log loss plus half the squared weights."""
    design = np.column_stack([np.ones(len(y)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design + penalty
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probability - y) + penalty @ weights
        )
    return lambda x_new: 1 / (1 + np.exp(-weights[0] - x_new @ weights[1:]))


def features_on_arrival(data_dir: str) -> dict[int, tuple[int, ...]]:
    """Compute each log row's point-in-time rates and lags by re-cleaning its series up to and including that row."""
    sql = f"WITH {VALIDATED_LOG_CTES} SELECT seq, ts, datapath, port, rx_bytes, tx_bytes FROM complete ORDER BY seq"
    series, features_by_seq = defaultdict(list), {}
    for seq, ts, datapath, port, *counters in zip(
        *run_sql(data_dir, sql).to_pydict().values(), strict=True
    ):
        series[datapath, port].append((ts, seq, *counters))
        history = sorted(row for row in series[datapath, port] if row[0] <= ts)
        deltas = [
            (curr[1], curr[2] - prev[2], curr[3] - prev[3])
            for prev, curr in pairwise(history)
        ]
        rates = [
            delta for delta in deltas if 0 <= min(delta[1:]) and max(delta[1:]) < 2**63
        ]
        if len(rates) > 1 and rates[-1][0] == seq:
            features_by_seq[seq] = (datapath, port, *rates[-1][1:], *rates[-2][1:])
    return features_by_seq
