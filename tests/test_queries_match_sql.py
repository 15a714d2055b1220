"""Test that every query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_table, run_sql
from tests.running import EAGER_SLICING_CONF, QUERIES, run_selected_queries, settings

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# This query's error metric is the square root of a difference of moments, so near zero it retains only half of a
# double's significant digits.
ABSOLUTE_TOLERANCES = {"per_port_models": 1e-6}


@pytest.fixture(scope="module")
def realistic_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, EAGER_SLICING_CONF):
        return run_selected_queries(request, spark, odd_dir)


def assert_matches_sql(results, input_dir, name):
    assert_same_table(
        results[name].result(),
        run_sql(input_dir, QUERIES[name].sql),
        ABSOLUTE_TOLERANCES.get(name, 1e-9),
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_realistic_tables(realistic_results, data_dir, name):
    assert_matches_sql(realistic_results, data_dir, name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_sliced_hot_key(
    odd_results, odd_dir, name
):
    assert_matches_sql(odd_results, odd_dir, name)
    assert odd_results[name].result().num_rows > 0
