"""Tests that task count scales with table size so that individual tasks stay small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from portpulse.models.comparison import ESTIMATORS
from portpulse.models.design import INPUTS, TARGET
from portpulse.models.scaling import fit_scaler
from portpulse.operators import slicing
from portpulse.plans import samples, traffic
from tests.compare import assert_same_table
from tests.running import EAGER_SLICING_CONF, settings
from tests.test_plans import get_plan_operators

ALWAYS_MEASURE_CONF = {slicing.MIN_MEASURED_BYTES_SETTING: "0"}


def max_partition_rows(df):
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def train(spark, cores):
    """Return a training set with 300 rows per core, where the target equals the first feature."""
    df = spark.range(300 * cores, numPartitions=cores)
    return df.selectExpr("id % 4", "id % 3", "0", "1", "1", "double(id % 4)").toDF(
        *INPUTS, TARGET
    )


def test_comparison_forest_is_full_size_with_node_id_cache_disabled(train):
    forest = ESTIMATORS["RandomForest"](train, fit_scaler(train)).fitted
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getCacheNodeIds()) == (
        50,
        6,
        False,
    )


@pytest.mark.parametrize(
    "values", [ALWAYS_MEASURE_CONF, EAGER_SLICING_CONF], ids=["whole", "sliced"]
)
def test_window_partitions_scale_with_row_count(
    spark, odd_dir, cores, monkeypatch, values
):
    expected = traffic.rolling_load(spark, odd_dir).toArrow()
    monkeypatch.setattr(slicing, "_SORTED_ROWS_PER_TASK", len(expected) // (2 * cores))
    with settings(spark, values):
        actual_df = traffic.rolling_load(spark, odd_dir)
        assert get_plan_operators(actual_df).count("Exchange") == 1
        assert actual_df.rdd.getNumPartitions() >= 2 * cores
        assert_same_table(actual_df, expected)


def test_counter_reset_partitions_scale_with_row_count(
    spark, odd_dir, cores, monkeypatch
):
    expected = samples.counter_resets(spark, odd_dir).toArrow()
    monkeypatch.setattr(
        slicing,
        "_SORTED_ROWS_PER_TASK",
        samples.counter_deltas(spark, odd_dir).count() // (2 * cores),
    )
    with settings(spark, ALWAYS_MEASURE_CONF):
        actual_df = samples.counter_resets(spark, odd_dir)
        assert get_plan_operators(actual_df).count("Exchange") == 2
        assert actual_df.rdd.getNumPartitions() >= 2 * cores
        assert_same_table(actual_df, expected)
