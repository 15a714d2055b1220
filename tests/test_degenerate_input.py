"""Tests for degenerate input: empty tables and an idle network with constant counters."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from portpulse.models.design import NotEnoughData
from portpulse.plans import forecasts, modelling
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.odd_tables import write_tables
from tests.running import QUERIES, run_selected_queries

# Queries without reference SQL that return no rows on empty input. The rest cannot fit a model and raise.
EMPTY_ON_EMPTY_INPUT = {
    "repaired_rates",
    "burstable_rates",
    "approx_rate_quantiles",
    "approx_congested_ports",
    "walk_forward_backtest",
    "cross_validate_by_switch",
    "multi_step_forecast",
    "cluster_ports",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def idle_dir(tmp_path_factory):
    samples = [
        (seq, datetime(2025, 1, 1) + timedelta(hours=seq), 1, 1, 5, 5)
        for seq in range(40)
    ]
    return write_tables(tmp_path_factory.mktemp("idle"), port_stats=samples)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(empty_results, empty_dir, name):
    if sql := QUERIES[name].sql:
        assert_same_table(empty_results[name].result(), run_sql(empty_dir, sql))
    elif name in EMPTY_ON_EMPTY_INPUT:
        assert empty_results[name].result().num_rows == 0
    else:
        with pytest.raises(NotEnoughData, match="No training rows"):
            empty_results[name].result()


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (modelling.fit_linear, "weight", 0),
        (modelling.fit_linear_svr, "objective", 0),
        (modelling.fit_tree, "prediction", 0),
        (modelling.fit_forest, "prediction", 0),
        (modelling.fit_svr, "prediction", 0),
        (modelling.standardize_features, "z_port", 0),
        (modelling.forward_feature_selection, "r2", 1),
        (modelling.walk_forward_backtest, "r2", 1),
        (modelling.tune_tree_depth, "train_r2", 1),
        (forecasts.congestion_early_warning, "probability", 0),
    ],
)
def test_query_on_single_idle_port(spark, idle_dir, query, column, value):
    assert set(sorted_rows(query(spark, idle_dir), column)) == {(value,)}


def test_perfect_fit_has_no_anomalies(spark, idle_dir):
    assert modelling.prediction_anomalies(spark, idle_dir).collect() == []
