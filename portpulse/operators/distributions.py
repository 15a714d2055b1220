"""Load distribution statistics: percentiles, drift and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from portpulse.functions.clock import MINUTE
from portpulse.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_values,
    running_sum,
)
from portpulse.operators.repair import to_rate_intervals, repaired_rates
from portpulse.operators.traffic import resample_rates
from portpulse.schemas import RATE_COLUMNS, SERIES_KEY
from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import materialize

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_KLL_SKETCH_SIZE = 4_096
# This resolution covers the BIGINT range with about 2,800 log-scale bands.
_BANDS_PER_LOG_UNIT = 64


def _rank_per_port(
    source: OrderedGroups, df: DataFrame, value_col: str, tiebreak_col: str
) -> GroupedData:
    """Rank and group ``df``, derived from ``source``, by port for ``_percentile``. Ranking avoids buffering a port's values."""
    ranked = source.regroup(
        df.select(*SERIES_KEY, value_col, tiebreak_col),
        SERIES_KEY,
        (value_col, tiebreak_col),
    )
    return ranked.scan(
        rank=running_sum(F.lit(1)), size=group_sum(F.lit(1))
    ).rows.groupBy(*SERIES_KEY)


def _percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile."""
    return F.min(
        F.when(100 * F.col("rank") >= percent * F.col("size"), F.col(value_col))
    )


def compute_port_percentiles(
    rates: OrderedGroups, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``rx_rate`` per port."""
    return _rank_per_port(rates, rates.rows, "rx_rate", "seq").agg(
        F.count("*").alias("n_samples"),
        *(_percentile("rx_rate", percent).alias(f"p{percent}") for percent in percents),
        F.max("rx_rate").alias("rx_peak"),
    )


def burstable_rates(
    series: OrderedGroups, percent: int = 95, bucket_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each port's burstable rate for link sizing and billing: a percentile of its five-minute averages.

    Each bucket uses the greater of rx and tx, in bits per second. Rates are repaired first so that bad counter
    readings are not billed. When ``n_buckets`` is below 20, the 95th percentile equals the peak.
    """
    bits_per_s = 8 * F.greatest("rx_total", "tx_total") / bucket_seconds
    buckets = resample_rates(
        to_rate_intervals(repaired_rates(series)), bucket_seconds
    ).withColumn("bits_per_s", bits_per_s)
    return _rank_per_port(series, buckets, "bits_per_s", "bucket_start").agg(
        F.count("*").alias("n_buckets"),
        F.avg("bits_per_s").alias("mean_bits_per_s"),
        _percentile("bits_per_s", percent).alias("burstable_bits_per_s"),
        F.max("bits_per_s").alias("peak_bits_per_s"),
    )


def approx_quantiles(
    rates: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of ``rx_rate`` per switch and network-wide (null ``datapath``).

    Rows are aggregated into one KLL sketch per switch, and those are merged for the network. The sketches
    store BIGINT values exactly, whereas ``percentile_approx`` would lose precision above 2^53.
    """
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percents])
    )
    return (
        rates.groupBy("datapath")
        .agg(
            F.count("*").alias("n_samples"),
            F.kll_sketch_agg_bigint("rx_rate", _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("datapath")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.kll_merge_agg_bigint("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "datapath", "n_samples", F.posexplode(estimates).alias("index", "estimate")
        )
        .select(
            "datapath",
            F.get(F.lit(list(percents)), "index").alias("pct"),
            "n_samples",
            "estimate",
        )
    )


def compute_drift_from_first_day(rates: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each later date's rates and the first date's (the baseline).

    Values are sorted only within narrow bands. Lower bands shift every CDF gap in a band by the same offset,
    so that offset is added afterwards from a table with one row per date and band.
    """
    counts = materialize(
        rates.unpivot(
            F.to_date("ts").alias("sample_date"), list(RATE_COLUMNS), "measure", "value"
        )
        .groupBy("measure", "sample_date", "value")
        .count()
    )
    date_counts = (
        counts.where(F.col("measure") == RATE_COLUMNS[0])
        .groupBy("sample_date")
        .sum("count")
        .collect()
    )
    base_date, n_base = min(date_counts, default=(None, None))
    # Safe to broadcast: one row per calendar date.
    date_counts_df = F.broadcast(
        create_local_df(
            rates.sparkSession, date_counts, "sample_date DATE, n_rows BIGINT"
        )
    )
    is_base = F.col("sample_date") == base_date
    shares = counts.join(date_counts_df, "sample_date").withColumn(
        "share", F.col("count") / F.col("n_rows")
    )
    bands = _compute_cdf_gaps_within_bands(
        shares.withColumn("base_share", F.when(is_base, F.col("share")).otherwise(0.0))
    )

    def sum_lower_bands(share_col: str, *keys: str) -> Column:
        lower_bands = (
            Window.partitionBy("measure", *keys)
            .orderBy("band")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(share_col).over(lower_bands))

    cdf_offset = F.col("lead")
    return (
        bands.withColumn(
            "lead",
            sum_lower_bands("share", "sample_date") - sum_lower_bands("base_share"),
        )
        .where(~is_base)
        .groupBy(
            "sample_date",
            "measure",
            F.lit(n_base).cast("long").alias("n_base"),
            "n_rows",
        )
        .agg(
            F.least(
                F.max(
                    F.greatest(
                        F.col("ahead") + cdf_offset, F.col("behind") - cdf_offset
                    )
                ),
                F.lit(1.0),
            ).alias("distance")
        )
    )


def _compute_cdf_gaps_within_bands(shares: DataFrame) -> DataFrame:
    """Compute, per band, the most each date's CDF rises above (``ahead``) and falls below (``behind``) the baseline CDF.

    The largest positive gap occurs at one of the date's own values, and the largest negative gap just before one.
    All dates share a single baseline running sum, so baseline rows are never replicated.
    """
    share = F.col("share")
    base_share = F.col("base_share")
    banded = shares.withColumn("band", F.floor(F.log1p("value") * _BANDS_PER_LOG_UNIT))
    by_value = OrderedGroups.of(banded, ("measure", "band"), ("value",)).scan(
        base_upto=running_sum(base_share)
    )
    with_base_cdf = by_value.with_columns(
        base_at=F.sum(base_share).over(by_value.window.rangeBetween(0, 0))
    ).rows
    by_date = by_value.regroup(
        with_base_cdf, ("measure", "band", "sample_date"), ("value",)
    ).scan(upto=running_sum(share))
    cdf_gap = F.col("upto") - F.col("base_upto")
    return by_date.rows.groupBy(*by_date.keys, "n_rows").agg(
        F.sum(share).alias("share"),
        F.sum(base_share).alias("base_share"),
        F.max(cdf_gap).alias("ahead"),
        F.max(share - F.col("base_at") - cdf_gap).alias("behind"),
    )


def compute_autocorrelation(rates: OrderedGroups, max_lag: int = 12) -> DataFrame:
    """Compute the autocorrelation of log-scale ``rx_rate`` at lags 1 to ``max_lag``, pooled across all ports."""
    pairs = (
        rates.with_columns(now=F.log1p("rx_rate"))
        .scan(history=previous_values(F.col("now"), max_lag))
        .rows.select("now", F.posexplode("history").alias("index", "earlier"))
        .where(F.col("earlier").isNotNull())
    )
    both_have_variance = (F.min("now") < F.max("now")) & (
        F.min("earlier") < F.max("earlier")
    )
    correlation = F.try_divide(
        F.covar_pop("now", "earlier"), F.stddev_pop("now") * F.stddev_pop("earlier")
    )
    correlations_by_lag = pairs.groupBy((F.col("index") + 1).alias("lag_steps")).agg(
        F.count("*").alias("n_pairs"),
        F.when(both_have_variance, correlation).alias("correlation"),
    )
    lags = pairs.sparkSession.range(1, max_lag + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("lag_steps")
    )
    return lags.join(correlations_by_lag, "lag_steps", "left").fillna({"n_pairs": 0})
