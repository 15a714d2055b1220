"""Fit and compare several regressors on the same train/test split."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.models.design import (
    NotEnoughData,
    Regressor,
    filter_test_rows,
    filter_train_rows,
)
from portpulse.models.linear import fit_linear
from portpulse.models.metrics import mae_bytes, r2_log
from portpulse.models.scaling import Scaler, fit_scaler
from portpulse.models.svr import DEFAULT_SETTINGS, SvrSettings, fit_svr
from portpulse.models.trees import MAX_DEPTH, fit_forest, fit_tree
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.local import create_local_df

Estimator = Callable[[DataFrame, Scaler], Regressor]

COMPARISON_HEADER = "Model,MAE,R2,TrainTime"


def build_default_estimators(
    settings: SvrSettings = DEFAULT_SETTINGS, max_depth: int = MAX_DEPTH
) -> dict[str, Estimator]:
    """Return the estimators to compare, named and ordered as they appear in the comparison file."""
    return {
        "LinearRegression": lambda train, _: fit_linear(train),
        "DecisionTree": partial(fit_tree, max_depth=max_depth),
        "RandomForest": partial(fit_forest, max_depth=max_depth),
        "SVR": partial(fit_svr, settings=settings),
    }


ESTIMATORS: Mapping[str, Estimator] = build_default_estimators()


class ModelScore(NamedTuple):
    """Evaluation metrics for one model. ``mae`` is in bytes and ``r2`` in log scale, so their rankings may differ."""

    model: str
    n_train: int
    n_test: int
    mae: float
    r2: float
    train_time: float


def compare_models(
    design: DataFrame, estimators: Mapping[str, Estimator] = ESTIMATORS
) -> list[ModelScore]:
    """Fit and evaluate each estimator, timing both steps. Materialize ``design`` first, as it is read many times."""
    train = filter_train_rows(design)
    test = filter_test_rows(design)
    scaler, scores = fit_scaler(train), []
    for name, fit in estimators.items():
        start_time = time.perf_counter()
        n_test, mae, r2 = (
            fit(train, scaler)
            .transform(test)
            .agg(F.count("*"), mae_bytes(), r2_log())
            .collect()[0]
        )
        if not n_test:
            raise NotEnoughData("test")
        scores.append(
            ModelScore(
                name, scaler.n_train, n_test, mae, r2, time.perf_counter() - start_time
            )
        )
    return scores


def select_best_model(scores: Sequence[ModelScore]) -> ModelScore:
    """Return the score with the lowest MAE in bytes. Ties go to the model listed first."""
    return min(scores, key=lambda score: score.mae)


def build_comparison_table(
    spark: SparkSession, scores: Sequence[ModelScore]
) -> DataFrame:
    """Return the scores as a DataFrame with an ``is_best`` flag."""
    schema = "model STRING, n_train BIGINT, n_test BIGINT, mae DOUBLE, r2 DOUBLE, train_time DOUBLE, is_best BOOLEAN"
    return create_local_df(
        spark,
        [(*score, score is select_best_model(scores)) for score in scores],
        schema,
    )


def write_comparison(
    spark: SparkSession, scores: Sequence[ModelScore], path: str
) -> None:
    """Write the scores to a single CSV file, overwriting any existing file."""
    lines = [
        COMPARISON_HEADER,
        *(
            f"{score.model},{score.mae},{score.r2},{score.train_time}"
            for score in scores
        ),
    ]
    FileSystem(spark, path).write_text(path, "\n".join(lines) + "\n")
