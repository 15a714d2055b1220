"""Port utilization and capacity forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import MICROS_PER_SECOND, micros_between
from portpulse.operators.cleaning import drop_incomplete
from portpulse.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_non_null,
    running_sum,
)
from portpulse.operators.rates import build_sample_series, compute_valid_rates
from portpulse.operators.timeline import interleave
from portpulse.schemas import RATE_COLUMNS, SERIES_KEY


def _to_bit_micros(rate: Column) -> Column:
    """Scale a byte count so that dividing by microseconds gives bits per second. Exact for any BIGINT."""
    return rate.cast("decimal(19,0)") * (8 * MICROS_PER_SECOND)


def _with_link_speeds(samples: DataFrame, speeds: DataFrame) -> OrderedGroups:
    """As-of join valid rates of positive duration to link speeds, adding ``elapsed_us``, ``speed_bps`` and ``over_line_rate``."""
    rates = compute_valid_rates(build_sample_series(samples)).rows.where("since < ts")
    intervals = rates.select(
        "seq",
        "ts",
        *SERIES_KEY,
        *RATE_COLUMNS,
        micros_between(F.col("since"), F.col("ts")).alias("elapsed_us"),
    )
    speed = F.zeroifnull("speed_bps").alias("announced")
    speed_updates = drop_incomplete(speeds, SERIES_KEY).select(
        "seq", "ts", *SERIES_KEY, speed
    )
    capacity = F.col("elapsed_us").cast("decimal(19,0)") * F.col("speed_bps")
    return (
        interleave(speed_updates, intervals, SERIES_KEY, like=(speeds, samples))
        .scan(in_force=previous_non_null(F.col("announced")))
        .where(F.col("is_row"))
        .with_columns(speed_bps=F.when(F.col("in_force") > 0, F.col("in_force")))
        .with_columns(
            over_line_rate=_to_bit_micros(F.greatest(*RATE_COLUMNS)) > capacity
        )
    )


def port_utilization(samples: DataFrame, speeds: DataFrame) -> DataFrame:
    """Compute each interval's throughput as a fraction of the latest line rate reported for its port.

    The speed and all derived columns are null if the link was last reported as down or of unknown speed, or was
    never reported. Utilization is not clipped: ``over_line_rate`` flags a wrong line rate or a bad counter reading.
    """
    capacity = (
        F.col("elapsed_us").cast("double")
        * F.col("speed_bps")
        / (8 * MICROS_PER_SECOND)
    )
    utilization = (
        (F.col(f"{direction}_rate") / capacity).alias(f"{direction}_utilization")
        for direction in ("rx", "tx")
    )
    return _with_link_speeds(samples, speeds).rows.select(
        "seq", "ts", *SERIES_KEY, "speed_bps", *utilization, "over_line_rate"
    )


def _compute_daily_peaks(intervals: OrderedGroups, percent: int) -> DataFrame:
    """Return the nearest-rank percentile of max(rx, tx) in bits per second, and the latest speed, per port and ``day``."""
    load_bps = F.call_function(
        "div", _to_bit_micros(F.greatest(*RATE_COLUMNS)), F.col("elapsed_us")
    )
    loads = intervals.rows.where(~F.col("over_line_rate")).select(
        *SERIES_KEY,
        F.unix_date(F.to_date("ts")).alias("day"),
        load_bps.alias("load"),
        "seq",
        "ts",
        "speed_bps",
    )
    ranked = intervals.regroup(loads, (*SERIES_KEY, "day"), ("load", "seq"))
    ranked = ranked.scan(rank=running_sum(F.lit(1)), size=group_sum(F.lit(1)))
    peak = F.min(F.when(100 * F.col("rank") >= percent * F.col("size"), F.col("load")))
    return ranked.rows.groupBy(*SERIES_KEY, "day").agg(
        peak.alias("peak"), F.max_by("speed_bps", "ts").alias("speed_bps")
    )


def capacity_outlook(
    samples: DataFrame, speeds: DataFrame, percent: int = 95, min_days: int = 3
) -> DataFrame:
    """Fit a linear trend to each port's daily peak load and estimate the ``days_left`` until it reaches the line rate.

    Intervals with an unknown line rate, or above it, are excluded. ``days_left`` is 0 if the port is already at capacity
    and null if its load is not growing. Both checks use exact integer arithmetic, so a flat load has exactly zero slope.
    """
    x = F.col("day").cast("decimal(10,0)")
    y = F.col("peak").cast("decimal(19,0)")
    n = F.count("*")
    s_xx = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    s_xy = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    speed = F.max_by("speed_bps", "day")
    scale = n * s_xx
    scaled_level = F.sum(y) * s_xx + s_xy * (n * F.max(x) - F.sum(x))
    scaled_headroom = speed * scale - scaled_level

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(numerator.cast("double"), denominator.cast("double"))

    peaks_by_port = _compute_daily_peaks(
        _with_link_speeds(samples, speeds), percent
    ).groupBy(*SERIES_KEY)
    trends = peaks_by_port.agg(
        n.alias("n_days"),
        F.date_from_unix_date(F.max("day")).alias("last_date"),
        speed.alias("speed_bps"),
        safe_divide(scaled_level, scale).alias("level_bps"),
        safe_divide(s_xy, s_xx).alias("growth_bps"),
        F.when(scaled_headroom <= 0, 0.0)
        .when(s_xy > 0, safe_divide(scaled_headroom, n * s_xy))
        .alias("days_left"),
    )
    return trends.where(F.col("n_days") >= min_days)
