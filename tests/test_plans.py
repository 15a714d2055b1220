"""Test the physical plan properties that determine performance on large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from portpulse.operators.rates import build_feature_table, build_sample_series
from portpulse.plans import (
    congestion,
    forecasts,
    logs,
    modelling,
    samples,
    switches,
    traffic,
)
from portpulse.schemas import SERIES_KEY
from portpulse.sources import tables


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_feature_table_uses_one_shuffle_one_sort_and_predicate_pushdown(
    spark, data_dir
):
    df = samples.classify_load(spark, data_dir)
    assert [
        get_plan_operators(df).count(op) for op in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert re.search(
        r"PushedFilters: .*IsNotNull\(ts\).*Not\(EqualNullSafe\(port,4294967294\)\)",
        explain_plan(df),
    )


@pytest.mark.parametrize(
    "query",
    [
        samples.series_quality,
        samples.repaired_rates,
        traffic.resample_traffic,
        traffic.rolling_load,
        traffic.rate_spikes,
        traffic.port_rate_percentiles,
        traffic.burstable_rates,
        congestion.congestion_episodes,
        modelling.best_baseline_per_port,
        forecasts.per_port_models,
        forecasts.smoothed_forecast,
    ],
)
def test_per_port_reports_use_one_shuffle_and_no_python_udfs_or_joins(
    spark, data_dir, query
):
    operators = get_plan_operators(query(spark, data_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [op for op in operators if re.search("Python|Arrow|Pandas|Join", op)]


@pytest.mark.usefixtures("eager_slicing")
def test_slicing_hot_port_adds_no_shuffle_or_sort(spark, odd_dir):
    operators = get_plan_operators(samples.classify_load(spark, odd_dir))
    assert [
        operators.count(op) for op in ("Exchange", "Sort", "BroadcastHashJoin")
    ] == [1, 1, 2]


def test_samples_bucketed_by_series_key_avoid_shuffle(spark, data_dir):
    tables.port_stats(spark, data_dir).write.bucketBy(4, *SERIES_KEY).saveAsTable(
        "bucketed_samples"
    )
    assert "Exchange" not in get_plan_operators(
        build_feature_table(build_sample_series(spark.table("bucketed_samples")))
    )


@pytest.mark.parametrize(
    "query",
    [
        switches.poll_gaps,
        switches.samples_by_switch_state,
        switches.switch_session_traffic,
    ],
)
def test_samples_are_matched_to_events_without_join(spark, data_dir, query):
    assert not [
        op
        for op in get_plan_operators(query(spark, data_dir))
        if re.search("Join|Cartesian", op)
    ]


def test_poll_gaps_prunes_counter_columns(spark, data_dir):
    assert "ReadSchema: struct<ts:timestamp_ntz,datapath:bigint>" in explain_plan(
        switches.poll_gaps(spark, data_dir)
    )


def test_log_lines_are_numbered_without_shuffle(spark, data_dir):
    assert "Exchange" not in get_plan_operators(logs.read_log_files(spark, data_dir))


def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir):
    assert (
        get_plan_operators(congestion.top_congested_ports(spark, data_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_skew_detection_is_skipped_when_table_fits_one_task(
    spark, data_dir, monkeypatch
):
    monkeypatch.delattr("portpulse.operators.slicing._measure")
    assert not build_sample_series(tables.port_stats(spark, data_dir)).sliced
