"""Port congestion analysis: episodes, status transitions, rankings and concurrency."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.clock import HOUR, period_start
from portpulse.functions.load import (
    STATUSES,
    is_congested,
    load_status_label,
    status_count_aggs,
)
from portpulse.functions.numeric import sum_bytes, exact_sum
from portpulse.operators.ordered import OrderedGroups, group_sum, running_sum
from portpulse.operators.rates import build_feature_table, lag_features
from portpulse.operators.timeline import split_at_midnight
from portpulse.schemas import SERIES_KEY
from portpulse.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def summarize_port_status(series: OrderedGroups) -> DataFrame:
    """Count each port's feature rows by status and report its latest status."""
    status = load_status_label(F.col("rx_rate"))
    last_status = F.max_by(status, F.struct(*series.order)).alias("last_status")
    return (
        build_feature_table(series)
        .groupBy(*SERIES_KEY)
        .agg(*status_count_aggs(status), last_status)
    )


def find_congestion_episodes(rates: OrderedGroups) -> DataFrame:
    """Find runs of consecutive congested intervals (gaps and islands), keyed by the running count of uncongested ones."""
    uncongested_flag = (~is_congested()).cast("int")
    return (
        rates.scan(
            calm_so_far=running_sum(uncongested_flag),
            calm_in_all=group_sum(uncongested_flag),
        )
        .rows.where(is_congested())
        .groupBy(*SERIES_KEY, "calm_so_far")
        .agg(
            F.min_by("seq", F.struct(*rates.order)).alias("first_seq"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("n_samples"),
            sum_bytes("rx_rate").alias("rx_total"),
            F.max("rx_rate").alias("rx_peak"),
            (F.col("calm_so_far") == F.max("calm_in_all")).alias("ongoing"),
        )
        .select(
            "first_seq",
            *SERIES_KEY,
            "started_at",
            "ended_at",
            "n_samples",
            "rx_total",
            "rx_peak",
            "ongoing",
        )
    )


def crosstab_statuses(df: DataFrame, first: Column, second: Column) -> DataFrame:
    """Cross-tabulate the statuses of two byte columns as ``first, second, count, share``.

    All nine status pairs are returned. ``share`` is normalized by the first status, and is null if that status never occurs.
    """
    counts = (
        df.groupBy(
            F.concat_ws(">", load_status_label(first), load_status_label(second)).alias(
                "pair"
            )
        )
        .count()
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pair", "count"))).alias(
                "counts"
            )
        )
    )
    pairs = (
        F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"))
        for a, b in product(STATUSES, STATUSES)
    )
    count = F.zeroifnull(
        F.try_element_at("counts", F.concat_ws(">", "first", "second"))
    )
    cells = counts.select("counts", F.inline(F.array(*pairs))).select(
        "first", "second", count.alias("count")
    )
    return cells.withColumn(
        "share", F.try_divide("count", F.sum("count").over(Window.partitionBy("first")))
    )


def status_transitions(rates: OrderedGroups) -> DataFrame:
    """Compute status transition counts and probabilities between consecutive intervals."""
    transitions = lag_features(rates).rows.where(F.col("rx_rate_lag1").isNotNull())
    matrix = crosstab_statuses(transitions, F.col("rx_rate_lag1"), F.col("rx_rate"))
    return matrix.toDF("from_status", "to_status", "n_transitions", "probability")


def top_congested_ports(rates: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequently congested ports per date. Spark keeps only ``count`` per date and task before the shuffle."""
    rank_window = Window.partitionBy("sample_date").orderBy(
        F.desc("n_congested"), F.desc("rx_total"), *SERIES_KEY
    )
    return (
        rates.groupBy(F.to_date("ts").alias("sample_date"), *SERIES_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(is_congested()).alias("n_congested"),
            exact_sum(F.col("rx_rate")).alias("rx_total"),
        )
        .where(F.col("n_congested") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count)
        .select(
            "sample_date",
            "place",
            *SERIES_KEY,
            "n_samples",
            "n_congested",
            F.col("rx_total").try_cast("long"),
        )
    )


def compute_peak_concurrency(rates: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently congested ports per date and when it was first reached.

    Intervals are split at midnight, so the sweep line starts from zero and runs independently for each date.
    """
    segments = split_at_midnight(
        rates.where(is_congested()).select("since", "ts"), "since", "ts"
    )
    boundary_events = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("ts").alias("at"), F.lit(-1).alias("step")),
    )
    deltas = materialize(
        segments.select("day", F.inline(boundary_events))
        .groupBy("day", "at")
        .agg(F.sum("step").alias("step"))
    )
    return (
        OrderedGroups.of(deltas, ("day",), ("at",))
        .scan(ports=running_sum(F.col("step")))
        .rows.groupBy(F.col("day").alias("peak_date"))
        .agg(
            F.max("ports").alias("peak_ports"),
            F.min_by("at", F.struct(-F.col("ports"), "at")).alias("peak_at"),
        )
    )


def approx_congested_ports(rates: DataFrame) -> DataFrame:
    """Count congested intervals and approximate distinct congested ports per hour, per day and overall.

    Rows are aggregated into one HyperLogLog sketch per hour; the coarser grains only merge those sketches.
    """
    hourly_sketches = (
        rates.where(is_congested())
        .groupBy(period_start(F.col("ts"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_congested"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEY), _HLL_LG_CONFIG_K).alias("ports"),
        )
        .withColumn("day", F.to_date("hour").cast("timestamp_ntz"))
    )
    grain = (
        F.when(F.col("hour").isNotNull(), "hour")
        .when(F.col("day").isNotNull(), "day")
        .otherwise("all")
    )
    return (
        hourly_sketches.rollup("day", "hour")
        .agg(
            F.sum("n_congested").alias("n_congested"),
            F.hll_union_agg("ports").alias("ports"),
        )
        .withColumn("n_ports", F.hll_sketch_estimate("ports"))
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "n_congested",
            "n_ports",
        )
    )


def find_heavy_hitter_switches(rates: DataFrame, percent: int = 1) -> DataFrame:
    """Return the switches that account for at least ``percent`` percent of all congested intervals.

    Partial aggregation already reduces the data to one counter per switch, so ``estimate`` is exact at no extra cost.
    """
    counts = materialize(
        rates.where(is_congested())
        .groupBy("datapath")
        .agg(F.count("*").alias("estimate"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("estimate")).scalar())
    return with_total.where(100 * F.col("estimate") >= percent * F.col("n_total"))
