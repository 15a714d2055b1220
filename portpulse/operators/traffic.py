"""Compute traffic volumes over time from the rate table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    period_start,
)
from portpulse.functions.load import (
    HIGH_BYTES,
    is_congested,
    load_status_label,
    status_count_aggs,
)
from portpulse.functions.numeric import sum_bytes, exact_sum, to_wide_decimal
from portpulse.operators.ordered import OrderedGroups, previous_values
from portpulse.operators.timeline import trailing_window
from portpulse.schemas import POLL_SECONDS, SERIES_KEY

_BUCKETS_PER_ARRAY = 1_024


def traffic_rollup(rates: DataFrame) -> DataFrame:
    """Aggregate traffic by date, switch and port, with subtotals at each coarser ``grain``."""
    grouping_id = F.grouping_id()
    grain = (
        F.when(grouping_id == 0, "port")
        .when(grouping_id == 1, "switch")
        .when(grouping_id == 3, "day")
        .otherwise("all")
    )
    daily_df = rates.groupBy(F.to_date("ts").alias("sample_date"), *SERIES_KEY).agg(
        F.count("*").alias("n_samples"),
        exact_sum(F.col("rx_rate")).alias("rx_total"),
        exact_sum(F.col("tx_rate")).alias("tx_total"),
        F.max("rx_rate").alias("rx_peak"),
        F.count_if(is_congested()).alias("n_congested"),
    )
    rollup_aggs = {
        "n_samples": F.sum,
        "rx_total": F.sum,
        "tx_total": F.sum,
        "rx_peak": F.max,
        "n_congested": F.sum,
    }
    return (
        daily_df.rollup("sample_date", *SERIES_KEY)
        .agg(
            grain.alias("grain"),
            *(agg_fn(name).alias(name) for name, agg_fn in rollup_aggs.items()),
        )
        .select("grain", *daily_df.columns)
    )


def throughput(rates: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Compute bits per second and ``timed_status``, the load status normalized to one poll interval.

    A missed poll doubles a rate without the port being any busier, so ``status`` may overstate its load.
    """
    elapsed_us = F.col("elapsed_us")
    intervals = rates.withColumn(
        "elapsed_us", micros_between(F.col("since"), F.col("ts"))
    ).where("since < ts")
    return intervals.select(
        "seq",
        *SERIES_KEY,
        (8.0 * MICROS_PER_SECOND * F.col("rx_rate") / elapsed_us).alias(
            "rx_bits_per_s"
        ),
        (8.0 * MICROS_PER_SECOND * F.col("tx_rate") / elapsed_us).alias(
            "tx_bits_per_s"
        ),
        load_status_label(F.col("rx_rate")).alias("status"),
        load_status_label(
            to_wide_decimal(F.col("rx_rate")) * (poll_seconds * MICROS_PER_SECOND),
            elapsed_us,
        ).alias("timed_status"),
    )


def resample_rates(rates: DataFrame, bucket_seconds: int = 5 * MINUTE) -> DataFrame:
    """Resample to fixed time buckets, prorating each interval's bytes by overlap so that totals are preserved.

    A zero-length interval is assigned to the bucket that contains it. Buckets are exploded in chunks, so
    that an interval spanning years never produces one huge array.
    """
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    start, end, bucket, chunk_start = (
        F.col(name) for name in ("start", "end", "bucket", "run")
    )

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(bucket_us))

    last_bucket = floor_to_bucket(F.greatest(start, end - 1))
    chunk_end = F.least(last_bucket, chunk_start + bucket_us * (_BUCKETS_PER_ARRAY - 1))
    overlap = F.least(end, bucket + bucket_us) - F.greatest(start, bucket)
    weight = F.when(end == start, 1.0).otherwise(overlap / (end - start))
    return (
        rates.withColumns(
            {"start": epoch_micros(F.col("since")), "end": epoch_micros(F.col("ts"))}
        )
        .withColumn(
            "run",
            F.explode(
                F.sequence(
                    floor_to_bucket(start),
                    last_bucket,
                    F.lit(bucket_us * _BUCKETS_PER_ARRAY),
                )
            ),
        )
        .withColumn(
            "bucket", F.explode(F.sequence(chunk_start, chunk_end, F.lit(bucket_us)))
        )
        .groupBy(*SERIES_KEY, "bucket")
        .agg(
            F.sum(weight * F.col("rx_rate")).alias("rx_total"),
            F.sum(weight * F.col("tx_rate")).alias("tx_total"),
        )
        .select(
            *SERIES_KEY,
            from_epoch_micros(bucket).alias("bucket_start"),
            "rx_total",
            "tx_total",
        )
    )


def rolling_load(rates: OrderedGroups, seconds: int = MINUTE) -> DataFrame:
    """Compute each interval's trailing mean and peak load, and the load status of that mean.

    Summing as doubles is safe: integers are exact up to 2^53, far above the status thresholds for a window.
    """
    rx_rate = F.col("rx_rate")
    n_samples = F.col("n_samples")
    rx_sum = F.col("rx_sum")
    windowed_df = trailing_window(
        rates,
        seconds,
        sums={"n_samples": F.lit(1), "rx_sum": rx_rate.cast("double")},
        maxima={"rx_peak": rx_rate},
    )
    return windowed_df.select(
        "seq",
        *SERIES_KEY,
        "n_samples",
        (rx_sum / n_samples).alias("rx_mean"),
        "rx_peak",
        load_status_label(rx_sum, n_samples).alias("sustained_status"),
    )


def rate_spikes(
    rates: OrderedGroups,
    lookback: int = 12,
    factor: int = 10,
    min_bytes: int = HIGH_BYTES,
) -> DataFrame:
    """Return intervals of at least ``min_bytes`` that exceed ``factor`` times the median of the prior ``lookback``."""
    rx_rate = F.col("rx_rate")
    prev_rates = F.col("before")
    sorted_rates = F.col("ranked")
    twice_median = (
        to_wide_decimal(sorted_rates[(lookback - 1) // 2]) + sorted_rates[lookback // 2]
    )
    return (
        rates.scan(before=previous_values(rx_rate, lookback))
        .rows.where((rx_rate >= min_bytes) & prev_rates[lookback - 1].isNotNull())
        .withColumn("ranked", F.sort_array(prev_rates))
        .where(2 * to_wide_decimal(rx_rate) > factor * twice_median)
        .select(
            "seq",
            "ts",
            *SERIES_KEY,
            "rx_rate",
            (twice_median.cast("double") / 2).alias("baseline"),
        )
    )


def hour_of_day_profile(rates: DataFrame) -> DataFrame:
    """Aggregate each switch's load by hour of day across dates; ``is_busiest`` flags the hour with the most bytes."""
    hourly_df = rates.groupBy("datapath", F.hour("ts").alias("hour_of_day")).agg(
        F.count_distinct(F.to_date("ts")).alias("n_days"),
        *status_count_aggs(load_status_label(F.col("rx_rate"))),
        F.avg("rx_rate").alias("rx_mean"),
        exact_sum(F.col("rx_rate")).alias("rx_total"),
    )
    volume_window = Window.partitionBy("datapath").orderBy(
        F.desc("rx_total"), "hour_of_day"
    )
    return hourly_df.withColumn(
        "is_busiest", F.row_number().over(volume_window) == 1
    ).drop("rx_total")


def flow_balance(rates: DataFrame) -> DataFrame:
    """Sum each switch's received and transmitted bytes per hour; ``imbalance`` is ``(rx - tx) / rx``."""
    rx_total = exact_sum(F.col("rx_rate"))
    tx_total = exact_sum(F.col("tx_rate"))
    return rates.groupBy(
        "datapath", period_start(F.col("ts"), HOUR).alias("hour_start")
    ).agg(
        F.count_distinct("port").alias("n_ports"),
        sum_bytes("rx_rate").alias("rx_total"),
        sum_bytes("tx_rate").alias("tx_total"),
        F.try_divide(
            (rx_total - tx_total).cast("double"), rx_total.cast("double")
        ).alias("imbalance"),
    )
