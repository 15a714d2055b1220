"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portpulse.operators.congestion import approx_congested_ports
from portpulse.operators.distributions import approx_quantiles
from portpulse.plans import congestion, traffic
from portpulse.plans.shared_sql import DATED_FEATURES_CTES
from tests.compare import run_sql


def assert_rank_error_within_tolerance(estimates, rates):
    estimates = estimates.collect()
    groups = [None, *set(rates.datapath)]
    assert {row[:2] for row in estimates} == {
        (group, pct) for group in groups for pct in (50, 90, 95, 99)
    }
    for datapath, pct, n_samples, estimate in estimates:
        values = (
            rates.rx_rate
            if datapath is None
            else rates.rx_rate[rates.datapath == datapath]
        )
        assert n_samples == len(values)
        assert values.min() <= estimate <= values.max()
        assert (
            100 * (values < estimate).mean() - 0.5
            <= pct
            <= 100 * (values <= estimate).mean() + 0.5
        )


def test_approx_quantiles_within_rank_error(spark, either_dir):
    rates = run_sql(
        either_dir, f"WITH {DATED_FEATURES_CTES} SELECT * FROM rates"
    ).to_pandas()
    assert_rank_error_within_tolerance(
        traffic.approx_rate_quantiles(spark, either_dir), rates
    )


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark):
    rates_df = spark.range(300_000).selectExpr(
        "least(id % 3, 1) AS datapath", "9007199254740993 + id * id AS rx_rate"
    )
    assert_rank_error_within_tolerance(
        approx_quantiles(rates_df), rates_df.toArrow().to_pandas()
    )


def test_approx_congested_port_count_is_close_to_exact_count(spark, either_dir):
    sql = f"""WITH {DATED_FEATURES_CTES}
    SELECT grain, period_start, count(*) AS n_congested, count(DISTINCT (datapath, port)) AS n_ports
    FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                 unnest([date_trunc('hour', ts), date_trunc('day', ts), NULL]) AS period_start FROM rates)
    WHERE rx_rate >= 50000000 GROUP BY ALL"""
    exact = {
        (row["grain"], row["period_start"]): row
        for row in run_sql(either_dir, sql).to_pylist()
    }
    estimates = {
        row[:2]: row
        for row in congestion.approx_congested_ports(spark, either_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for period, row in estimates.items():
        assert row.n_congested == exact[period]["n_congested"]
        assert row.n_ports == pytest.approx(exact[period]["n_ports"], rel=0.05, abs=2)


def test_daily_count_deduplicates_ports_congested_in_multiple_hours(spark):
    ts = F.expr(
        "TIMESTAMP_NTZ '2025-03-30 02:30:00' + INTERVAL 1 HOUR * (id % 2)"
    ).alias("ts")
    rates_df = spark.range(200_000).select(
        ts, F.expr("id div 2 AS datapath"), F.lit(1).alias("port")
    )
    estimates = approx_congested_ports(
        rates_df.withColumn("rx_rate", F.lit(50_000_000))
    ).collect()
    assert [row.n_ports for row in estimates] == pytest.approx([100_000] * 4, rel=0.05)
