"""Test that sliced windows match regular windows and distribute a hot key across many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portpulse.operators.numbering import with_row_number
from portpulse.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_non_null,
    previous_values,
    running_max,
    running_sum,
)
from portpulse.operators.rates import build_sample_series
from portpulse.operators.timeline import trailing_window
from tests.compare import assert_same_table


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with two hot keys whose hashes collide, many small groups, and long runs of null values."""
    return spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1L ELSE id % 50 END AS a",
        "CASE id % 3 WHEN 0 THEN 1L WHEN 1 THEN NULL ELSE 2L END AS b",
        "if(id % 7 = 0, NULL, concat('é\"', id * 37 % 11)) AS name",
        "id",
        "if(id % 97 < 4, id * 31 % 17, NULL) AS value",
    )


def apply_all_scans(groups):
    value = F.col("value")
    scanned = groups.scan(
        last=previous_non_null(value),
        total=running_sum(value),
        top=running_max(value),
        all=group_sum(value),
    )
    return (
        scanned.where(F.col("total") % 3 != 0)
        .scan(history=previous_values(F.col("id"), 40))
        .rows
    )


@pytest.mark.usefixtures("eager_slicing")
@pytest.mark.parametrize("keys", [("a", "b"), ()])
def test_sliced_scans_match_unsliced_scans(rows, keys):
    sliced = OrderedGroups.of(rows, keys, ("name", "id"))
    assert sliced.sliced
    expected = (
        apply_all_scans(OrderedGroups(rows, keys, ("name", "id")))
        .orderBy("id")
        .collect()
    )
    assert apply_all_scans(sliced).orderBy("id").collect() == expected != []


@pytest.mark.usefixtures("eager_slicing")
def test_slice_boundaries_from_unrepresentative_table_do_not_affect_results(rows):
    sliced = OrderedGroups.of(
        rows, ("a", "b"), ("id",), like=rows.where("id < 200 AND a IS NULL")
    )
    expected = (
        apply_all_scans(OrderedGroups(rows, ("a", "b"), ("id",)))
        .orderBy("id")
        .collect()
    )
    assert apply_all_scans(sliced).orderBy("id").collect() == expected


def test_balanced_groups_are_not_sliced(spark):
    assert not OrderedGroups.of(
        spark.range(600_000).selectExpr("id % 100 AS key", "id"), ("key",), ("id",)
    ).sliced


def make_skewed_samples(spark, offset_micros_expr):
    """Build 300,000 samples, a third from one port, timestamped ``offset_micros_expr`` microseconds after midnight."""
    return spark.range(300_000).selectExpr(
        "id AS seq",
        f"timestampadd(MICROSECOND, {offset_micros_expr}, TIMESTAMP_NTZ '2025-03-30 00:00:00') AS ts",
        "if(id % 3 = 0, -1, id % 1000) AS datapath",
        "1L AS port",
        "id AS rx_bytes",
        "id AS tx_bytes",
    )


@pytest.mark.parametrize(
    "micros",
    ["id * 1000000", "id div 1000", "0"],
    ids=["days", "microseconds", "copies"],
)
def test_hot_port_is_split_into_small_slices(spark, micros):
    series = build_sample_series(make_skewed_samples(spark, micros))
    assert (
        series.frame.groupBy(*series.parts).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_trailing_window_scales_when_all_rows_fall_in_one_window(spark):
    samples_df = make_skewed_samples(spark, "id * 100 + 45000000")
    result = trailing_window(
        build_sample_series(samples_df), 60, sums={"n": F.lit(1)}, maxima={}
    ).where("datapath = -1")
    assert result.agg(
        F.count("*"), F.count_if(F.expr("n = seq div 3 + 1"))
    ).first() == (100_000, 100_000)


def test_row_numbers_are_sequential_across_uneven_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=13).where("id < 100 OR id >= 600")
    expected = df.withColumn("number", F.expr("if(id < 100, id, id - 500)"))
    assert_same_table(with_row_number(df, "number"), expected.toArrow())
