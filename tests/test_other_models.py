"""Test tree, SVR, congestion warning and clustering models against brute-force references and held-out data."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from portpulse.jobs.training import train_and_compare
from portpulse.models.comparison import ModelScore, select_best_model
from portpulse.models.design import INPUTS, TARGET, materialize_design_table
from portpulse.models.linear import fit_linear
from portpulse.plans import forecasts, modelling
from portpulse.plans.inputs import load_csv_log, features
from portpulse.plans.shared_sql import DATED_FEATURES_CTES, LOG_FEATURES_CTES
from tests import brute_force
from tests.brute_force import (
    TERMS,
    fit_greedy_tree,
    inputs,
    fit_least_squares,
    fit_linear_svr,
    r2,
    status,
    svr_objective,
    target,
)
from tests.compare import run_sql


@pytest.fixture(scope="module")
def rows(either_dir):
    return brute_force.features(either_dir)


@pytest.fixture(scope="module")
def train(rows):
    return rows[~rows.is_test]


@pytest.fixture(scope="module")
def held_out(rows):
    return rows[rows.is_test]


def mean_squared_error(rows, predicted):
    return np.mean((target(rows) - predicted) ** 2)


def mean_absolute_error(rows, predicted):
    return np.mean(np.abs(target(rows) - predicted))


def test_tree_training_error_is_close_to_exact_greedy_tree(
    spark, either_dir, rows, train
):
    result = modelling.fit_tree(spark, either_dir).toPandas().sort_values("seq")
    assert result.seq.tolist() == rows.seq.tolist()
    assert result.leaf.nunique() <= 64
    train_result = result[~result.is_test]
    assert_allclose(
        result.prediction,
        result.leaf.map(train_result.groupby("leaf").target.mean()),
        atol=1e-9,
    )
    reference_predictions = fit_greedy_tree(inputs(train), target(train), 6)(
        inputs(train)
    )
    assert mean_squared_error(
        train, train_result.prediction
    ) <= 1.25 * mean_squared_error(train, reference_predictions)


def test_forest_holdout_error_is_close_to_exact_greedy_tree(
    spark, either_dir, train, held_out
):
    result = modelling.fit_forest(spark, either_dir).toPandas().sort_values("seq")
    assert result.seq.tolist() == held_out.seq.tolist()
    assert result.prediction.between(target(train).min(), target(train).max()).all()
    reference_predictions = fit_greedy_tree(inputs(train), target(train), 6)(
        inputs(held_out)
    )
    assert mean_squared_error(held_out, result.prediction) <= 1.1 * mean_squared_error(
        held_out, reference_predictions
    )


def test_truncated_tree_matches_separately_fitted_shallower_trees(
    spark, either_dir, train, held_out
):
    trials = sorted(modelling.tune_tree_depth(spark, either_dir).collect())
    assert [trial[:3] for trial in trials] == [
        (depth, len(train), len(held_out)) for depth in (2, 4, 6, 8)
    ]
    for trial in trials:
        reference_predictions = fit_greedy_tree(
            inputs(train), target(train), trial.max_depth
        )(inputs(train))
        assert trial.train_r2 == pytest.approx(
            r2(target(train), reference_predictions), abs=0.03
        )
        assert trial.is_best == (
            trial is min(trials, key=lambda candidate: candidate.mae)
        )
    standalone_result = (
        modelling.fit_tree(spark, either_dir)
        .where("is_test")
        .toPandas()
        .sort_values("seq")
    )
    expected_mae = np.abs(
        np.expm1(standalone_result.prediction.to_numpy()) - held_out.rx_rate
    ).mean()
    assert trials[2].mae == pytest.approx(expected_mae)


def test_forest_ranks_a_rate_feature_most_important(spark, data_dir):
    ranking = sorted(modelling.forest_feature_importance(spark, data_dir).collect())
    importances = [row.importance for row in ranking]
    assert {row.feature for row in ranking} == set(TERMS[1:])
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert "rate" in ranking[0].feature


def test_kernel_svr_holdout_error_is_close_to_linear_svr(
    spark, either_dir, train, held_out
):
    result = modelling.fit_svr(spark, either_dir).toPandas().sort_values("seq")
    assert result.seq.tolist() == held_out.seq.tolist()
    linear_predictions = fit_linear_svr(inputs(train), target(train))[1](
        inputs(held_out)
    )
    assert mean_absolute_error(
        held_out, result.prediction
    ) <= 1.1 * mean_absolute_error(held_out, linear_predictions)


def test_linear_svr_minimizes_objective(spark, either_dir, rows):
    x, y = inputs(rows), target(rows)
    result = (
        modelling.fit_linear_svr(spark, either_dir)
        .toPandas()
        .set_index("term")
        .loc[TERMS]
    )
    assert_allclose(result.objective, svr_objective(result.weight.to_numpy(), x, y))
    assert_allclose(
        result.objective, svr_objective(fit_linear_svr(x, y)[0], x, y), rtol=0.005
    )


@pytest.fixture(scope="module")
def wave(spark):
    """Return a design table whose target is the sine of one feature, with 5% outliers."""
    columns = (
        "id / 200",
        "0.0D",
        "0.0D",
        "1",
        "1",
        "sin(id / 200)",
        "sin(id / 200) + if(id % 20 = 0, 15, 0)",
    )
    return spark.range(2_000).selectExpr(*columns).toDF(*INPUTS, "truth", TARGET)


def test_training_compares_four_models_and_overwrites_results_file(
    spark, data_dir, tmp_path, caplog
):
    log_features = brute_force.features(data_dir, LOG_FEATURES_CTES)
    train = log_features[~log_features.is_test]
    test = log_features[log_features.is_test]
    results_path = tmp_path / "results.csv"
    results_path.write_text("an earlier run\n")
    with caplog.at_level(logging.INFO, "portpulse"):
        scores = train_and_compare(
            load_csv_log(spark, data_dir), str(results_path)
        ).toPandas()

    assert scores.model.tolist() == [
        "LinearRegression",
        "DecisionTree",
        "RandomForest",
        "SVR",
    ]
    assert (set(scores.n_train), set(scores.n_test)) == ({len(train)}, {len(test)})
    predicted = fit_least_squares(inputs(train), target(train))[1](inputs(test))
    assert scores.mae[0] == pytest.approx(
        np.abs(np.expm1(predicted) - test.rx_rate).mean()
    )
    assert scores.r2[0] == pytest.approx(r2(target(test), predicted))
    assert scores.r2.min() >= scores.r2[0] - 0.15
    assert scores.is_best.tolist() == (scores.mae == scores.mae.min()).tolist()

    saved = pd.read_csv(results_path)
    assert saved.columns.tolist() == ["Model", "MAE", "R2", "TrainTime"]
    assert saved.Model.tolist() == scores.model.tolist()
    assert_allclose(
        saved[["MAE", "R2", "TrainTime"]], scores[["mae", "r2", "train_time"]]
    )
    assert all(
        text in caplog.text
        for text in (f"'train': {len(train)}", "Target:", "Best model:")
    )


def test_select_best_model_breaks_ties_by_list_order():
    scores = [
        ModelScore(name, 1, 1, mae, 0.0, 0.0)
        for name, mae in (("worse", 2.0), ("first", 1.0), ("second", 1.0))
    ]
    assert select_best_model(scores).model == "first"


def test_live_model_is_fitted_on_full_history(spark, either_dir):
    log_features = brute_force.features(either_dir, LOG_FEATURES_CTES)
    (log_stats,) = run_sql(
        either_dir, "SELECT count(*) AS size, max(seq) AS last FROM counter_log"
    ).to_pylist()
    result = (
        modelling.fit_live_model(spark, either_dir)
        .toPandas()
        .set_index("feature")
        .loc[TERMS[1:]]
    )
    assert_allclose(
        result[["center", "spread"]].T, brute_force.fit_scaling(inputs(log_features))
    )
    metadata = (
        result[["n_train", "raw_rows", "next_seq"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert metadata == [[len(log_features), log_stats["size"], log_stats["last"] + 1]]
    linear_predictions = fit_linear_svr(inputs(log_features), target(log_features))[1](
        inputs(log_features)
    )
    assert result.mae_log.max() <= 1.05 * mean_absolute_error(
        log_features, linear_predictions
    )


def test_incremental_poll_reports_new_rows_of_full_cleaned_log(spark, data_dir):
    log_features = brute_force.features(data_dir, LOG_FEATURES_CTES)
    is_new = (
        log_features.seq
        > run_sql(data_dir, "SELECT (min(seq) + max(seq)) // 2 FROM counter_log")[0][
            0
        ].as_py()
    )
    history = log_features[~is_new]
    new_rows = log_features[is_new]
    result = (
        modelling.report_new_log_rows(spark, data_dir).toPandas().sort_values("seq")
    )
    assert (result.seq.tolist(), result.actual.tolist()) == (
        new_rows.seq.tolist(),
        new_rows.rx_rate.tolist(),
    )
    assert result.status.tolist() == status(new_rows.rx_rate)
    assert (
        mean_absolute_error(new_rows, np.log1p(result.predicted))
        < mean_absolute_error(new_rows, target(history).mean()) / 2
    )


def test_congestion_warning_matches_regularized_logistic_regression(
    spark, either_dir, train, held_out
):
    train, test = (
        split[split.rx_rate_lag1 < 50_000_000] for split in (train, held_out)
    )
    predict_proba = brute_force.logistic(
        inputs(train)[:, :2], (train.rx_rate >= 50_000_000).to_numpy(float)
    )
    result = (
        forecasts.congestion_early_warning(spark, either_dir)
        .toPandas()
        .sort_values("seq")
    )
    assert (result.seq.tolist(), result.congested.tolist()) == (
        test.seq.tolist(),
        (test.rx_rate >= 50_000_000).tolist(),
    )
    assert_allclose(result.probability, predict_proba(inputs(test)[:, :2]), atol=1e-4)


def test_clusters_match_twenty_kmeans_iterations(spark, either_dir):
    sql = f"""WITH {DATED_FEATURES_CTES} SELECT avg(ln(1 + rx_rate::DOUBLE)), avg(ln(1 + tx_rate::DOUBLE))
              FROM rates GROUP BY datapath, port ORDER BY datapath, port"""
    points = run_sql(either_dir, sql).to_pandas().to_numpy()
    centers = np.repeat([[0.0], [6], [12], [18]], 2, axis=1)
    for _ in range(20):
        labels = np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)
        for cluster_id in set(labels):
            centers[cluster_id] = points[labels == cluster_id].mean(axis=0)
    result = (
        forecasts.cluster_ports(spark, either_dir)
        .toPandas()
        .sort_values(["datapath", "port"])
    )
    assert result.cluster_id.tolist() == labels.tolist()
    assert_allclose(
        result[["rx_level", "tx_level", "center_rx", "center_tx"]],
        np.hstack([points, centers[labels]]),
    )
