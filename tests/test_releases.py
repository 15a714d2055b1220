"""Test model promotion: candidate selection, publishing and use of the released model."""

from __future__ import annotations

import numpy as np
import pytest

from portpulse.functions.load import Thresholds
from portpulse.plans import inputs, modelling
from portpulse.sources.stored import read_table
from tests import brute_force


def test_promotes_candidate_with_lowest_mae(spark, data_dir):
    rows = brute_force.features(data_dir)
    train = rows[~rows.is_test]
    test = rows[rows.is_test]
    result = modelling.promote_model(spark, data_dir).toPandas().sort_values("seq")
    assert (result.seq.tolist(), result.actual.tolist()) == (
        test.seq.tolist(),
        test.rx_rate.tolist(),
    )
    best_model = min(
        ("incumbent", "svr", "tree"),
        key=lambda name: np.abs(result[f"{name}_bytes"] - result.actual).mean(),
    )
    assert set(result.winner) == {best_model} and result.predicted.equals(
        result[f"{best_model}_bytes"]
    )
    assert result.tree_bytes.nunique() <= 32
    expected_statuses = np.array(["Normal", "High", "Congested"])[
        np.digitize(result.actual, [3_125_000, 312_500_000])
    ]
    assert result.status.tolist() == expected_statuses.tolist()
    _, predict_linear = brute_force.fit_least_squares(
        brute_force.inputs(train), brute_force.target(train)
    )
    linear_mae = np.abs(
        predict_linear(brute_force.inputs(test)) - brute_force.target(test)
    ).mean()
    for kernel_predictions in (result.incumbent_bytes, result.svr_bytes):
        assert (
            np.abs(np.log1p(kernel_predictions) - np.log1p(result.actual)).mean()
            < linear_mae
        )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Thresholds, {"high_bytes": 10**9}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError, match="must"):
        kind(**values)
