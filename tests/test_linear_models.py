"""Test the least-squares queries against NumPy reference results on the same rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from portpulse.models.design import INPUTS, TARGET
from portpulse.models.linear import fit_linear
from portpulse.models.moments import Moments
from portpulse.plans import forecasts, modelling, streams
from portpulse.plans.shared_sql import MIDPOINT_SEQ_EXPR, STREAMED_FEATURES_CTES
from tests import brute_force
from tests.brute_force import TERMS, inputs, fit_least_squares, r2, status, target
from tests.compare import run_sql


@pytest.fixture(scope="module")
def rows(either_dir):
    return brute_force.features(either_dir)


def predict_least_squares(train, test):
    return fit_least_squares(inputs(train), target(train))[1](inputs(test))


def measure(train, test):
    """Fit least squares on ``train``, evaluate on ``test`` and return ``(n_train, n_test, mae, r2)``."""
    predicted = predict_least_squares(train, test)
    return (
        len(train),
        len(test),
        np.abs(np.expm1(predicted) - test.rx_rate).mean(),
        r2(target(test), predicted),
    )


def assert_coefficients(coefficients, train):
    coefficients = coefficients.toPandas().set_index("term").loc[TERMS]
    assert_allclose(
        coefficients.weight,
        fit_least_squares(inputs(train), target(train))[0],
        rtol=0,
        atol=1e-9,
    )
    assert set(coefficients.n_train) == {len(train)}


def test_coefficients_match_numpy(spark, either_dir, rows):
    assert_coefficients(modelling.fit_linear(spark, either_dir), rows[~rows.is_test])


def test_reloaded_model_scores_every_row(spark, either_dir, rows):
    report = (
        modelling.score_saved_model(spark, either_dir).toPandas().sort_values("seq")
    )
    assert_allclose(
        report.predicted,
        np.expm1(predict_least_squares(rows[~rows.is_test], rows)),
        rtol=1e-9,
        atol=1e-6,
    )
    assert report.predicted_bytes.tolist() == [
        round(value) for value in report.predicted
    ]
    assert report.actual.tolist() == rows.rx_rate.tolist()
    assert report.status.tolist() == status(rows.rx_rate)


def test_status_confusion_matrix(spark, either_dir, rows):
    test = rows[rows.is_test]
    actual = status(test.rx_rate)
    pair_counts = Counter(
        zip(
            actual,
            status(np.expm1(predict_least_squares(rows[~rows.is_test], test))),
            strict=True,
        )
    )
    cells = modelling.predicted_status_confusion(spark, either_dir).collect()
    assert len({cell[:2] for cell in cells}) == 9
    for cell in cells:
        assert cell.n_rows == pair_counts[cell[:2]]
        assert cell.share == pytest.approx(
            cell.n_rows / actual.count(cell.actual_status)
        )


def test_errors_by_switch(spark, either_dir, rows):
    metrics = {
        row.datapath: row[1:]
        for row in modelling.model_errors_by_switch(spark, either_dir).collect()
    }
    train = rows[~rows.is_test]
    test_by_switch = rows[rows.is_test].groupby("datapath")
    assert metrics.keys() == test_by_switch.groups.keys()
    for datapath, test in test_by_switch:
        bias = np.mean(target(test) - predict_least_squares(train, test))
        assert_allclose(metrics[datapath], (*measure(train, test)[1:], bias))


def test_anomalies_have_standardized_residuals_beyond_three_sigma(
    spark, either_dir, rows
):
    residuals = target(rows) - predict_least_squares(rows, rows)
    scores = residuals / np.sqrt(np.mean(residuals**2))
    anomalies = (
        modelling.prediction_anomalies(spark, either_dir).toPandas().sort_values("seq")
    )
    assert anomalies.seq.tolist() == rows.seq[np.abs(scores) > 3].tolist() != []
    assert_allclose(anomalies.score, scores[np.abs(scores) > 3])


def test_walk_forward_trains_on_earlier_dates_only(spark, either_dir, rows):
    dates = rows.ts.dt.date
    result = sorted(modelling.walk_forward_backtest(spark, either_dir).collect())
    assert [row.test_date for row in result] == sorted(set(dates))[1:]
    for date, *metrics in result:
        assert_allclose(metrics, measure(rows[dates < date], rows[dates == date]))


def test_cross_validation_groups_folds_by_switch(spark, either_dir, rows):
    folds = rows.datapath.map(
        lambda datapath: int(hashlib.md5(f"42:{datapath}".encode()).hexdigest()[:8], 16)
        % 5
    )
    result = sorted(modelling.cross_validate_by_switch(spark, either_dir).collect())
    assert [row.fold for row in result] == sorted(set(folds))
    for fold, *metrics in result:
        assert_allclose(metrics, measure(rows[folds != fold], rows[folds == fold]))


def test_forward_selection_adds_best_feature_at_each_step(spark, either_dir, rows):
    x, y, selected = inputs(rows), target(rows), []

    def compute_r2(columns):
        return r2(y, fit_least_squares(x[:, columns], y)[1](x[:, columns]))

    for step in sorted(
        modelling.forward_feature_selection(spark, either_dir).collect()
    ):
        selected.append(
            max(
                set(range(5)) - set(selected),
                key=lambda column: compute_r2([*selected, column]),
            )
        )
        assert (step.feature, step.r2) == (
            TERMS[1 + selected[-1]],
            pytest.approx(compute_r2(selected), abs=1e-10),
        )
    assert len(selected) == 5


def test_multi_step_forecast_is_recursive(spark, either_dir, rows):
    lags, rates = (
        np.log1p(rows[columns].to_numpy(float))
        for columns in (TERMS[1:3], ["rx_rate", "tx_rate"])
    )
    models = [fit_least_squares(lags, rate)[1] for rate in rates.T]
    latest = rows.sort_values(["ts", "seq"]).groupby(["datapath", "port"]).last()
    state = np.log1p(latest[["rx_rate", "tx_rate"]].to_numpy(float))
    result = (
        forecasts.multi_step_forecast(spark, either_dir)
        .toPandas()
        .sort_values(["datapath", "port"])
    )
    assert len(result) == 12 * len(latest)
    for step in range(1, 13):
        state, step_rows = (
            np.column_stack([model(state) for model in models]),
            result[result.step == step],
        )
        assert_allclose(step_rows[["rx_forecast", "tx_forecast"]], np.expm1(state))
        assert step_rows.status.tolist() == status(np.expm1(state[:, 0]))


def test_streaming_refit_matches_batch_fit(spark, odd_dir):
    assert_coefficients(
        streams.stream_refit_linear(spark, odd_dir),
        brute_force.features(odd_dir, STREAMED_FEATURES_CTES),
    )


def test_stream_status_reports_only_new_rows(spark, odd_dir):
    streamed = brute_force.features(odd_dir, STREAMED_FEATURES_CTES)
    is_history = (
        streamed.seq <= run_sql(odd_dir, f"SELECT {MIDPOINT_SEQ_EXPR}")[0][0].as_py()
    )
    history = streamed[is_history]
    new_rows = streamed[~is_history]
    result = streams.stream_status(spark, odd_dir).toPandas().sort_values("seq")
    assert (result.seq.tolist(), result.actual.tolist()) == (
        new_rows.seq.tolist(),
        new_rows.rx_rate.tolist(),
    )
    assert result.status.tolist() == status(new_rows.rx_rate)
    assert_allclose(
        result.predicted,
        np.expm1(predict_least_squares(history, new_rows)),
        rtol=1e-9,
        atol=1e-6,
    )


@pytest.fixture
def degenerate(spark):
    """Return a design table with one constant feature and ``datapath`` collinear with ``port``."""
    columns = (
        "id % 7",
        "0.1D",
        "id % 5",
        "id % 2",
        "280000000000000 + id % 2",
        "3.0D * (id % 2) + id % 5",
    )
    return spark.range(70).selectExpr(*columns).toDF(*INPUTS, TARGET)


def test_collinear_features_share_weight_and_constant_features_get_zero(degenerate):
    model = fit_linear(degenerate)
    assert_allclose(model.slopes(), [0, 0, 1, 1.5, 1.5], atol=1e-9)
    assert (model.weights[1], model.scaler.spread[1], model.scaler.n_varying) == (
        0,
        1,
        4,
    )


def test_merged_moments_match_full_dataset_moments(degenerate):
    partials = [
        Moments.of(degenerate.where(condition))
        for condition in ("log_rx_lag < 2", "false", "log_rx_lag >= 2")
    ]
    merged = partials[0] + partials[1] + Moments.from_dict(partials[2].to_dict())
    expected = Moments.of(degenerate)
    assert merged.count == expected.count == 70
    assert merged.low.tolist() == expected.low.tolist()
    assert_allclose(merged.excess, expected.excess, rtol=1e-15)
    assert_allclose(merged.covariance, expected.covariance, atol=1e-12)
