"""Derive rates and lag features from cumulative counters.

A *rate* is the byte delta since the series' previous sample; it is not divided by elapsed time.
The steps run in a fixed order: compute deltas, drop resets, add lags. A reset row is therefore still
the baseline for the next rate, but the next lag skips it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.load import CONGESTED_BYTES, HIGH_BYTES, load_status_label
from portpulse.operators.cleaning import (
    drop_incomplete,
    drop_management_port,
    filter_usable_samples,
)
from portpulse.operators.numbering import with_row_number
from portpulse.operators.ordered import OrderedGroups, previous_non_null, running_max
from portpulse.schemas import COUNTER_COLUMNS, LAG_COLUMNS, SERIES_KEY


def build_sample_series(samples: DataFrame) -> OrderedGroups:
    """Group the usable timestamped samples by series, ordered by event time with ties broken by arrival order."""
    keyed_samples = drop_management_port(drop_incomplete(samples, SERIES_KEY))
    return OrderedGroups.of(
        filter_usable_samples(samples), SERIES_KEY, ("ts", "seq"), like=keyed_samples
    )


def build_log_series(
    parsed_log: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> OrderedGroups:
    """Group the valid rows from ``parse_and_materialize_log`` by series, ordered by time of day, then ``arrival_cols``.

    The log has no dates, so rows from different days interleave.
    """
    order = ("second_of_day", *arrival_cols)
    samples = parsed_log.where(F.col("verdict") == "ok").select(
        *order, *SERIES_KEY, *COUNTER_COLUMNS
    )
    return OrderedGroups.of(samples, SERIES_KEY, order)


def drop_late_samples(series: OrderedGroups) -> OrderedGroups:
    """Drop out-of-order samples from ``series``, which must be in arrival order. An equal timestamp is not late."""
    return series.scan(newest_ts=running_max(F.col("ts"))).where(
        F.col("ts") == F.col("newest_ts")
    )


def build_streaming_series(samples: DataFrame) -> OrderedGroups:
    """Build the series as the streaming jobs process them: in arrival order, without late samples."""
    return drop_late_samples(
        OrderedGroups.of(
            filter_usable_samples(samples), SERIES_KEY, ("seq",), like=samples
        )
    )


def sort_series(samples: DataFrame) -> DataFrame:
    """Sort for output by switch, port and time, with nulls last and ties broken by arrival order."""
    return samples.orderBy(
        *(F.asc_nulls_last(name) for name in (*SERIES_KEY, "ts", "seq"))
    )


def with_counter_deltas(
    series: OrderedGroups, time_col: str | None = None
) -> OrderedGroups:
    """Add the deltas ``rx_rate`` and ``tx_rate``, and ``since``, the previous row's ``time_col`` value.

    ``time_col`` defaults to the first order column. The rates are null on a series' first row, and
    where a corrupt counter makes the delta overflow BIGINT.
    """
    return series.scan(
        since=previous_non_null(F.col(time_col or series.order[0])),
        rx_rate=previous_non_null(F.col("rx_bytes")),
        tx_rate=previous_non_null(F.col("tx_bytes")),
    ).with_columns(
        rx_rate=F.try_subtract("rx_bytes", "rx_rate"),
        tx_rate=F.try_subtract("tx_bytes", "tx_rate"),
    )


def has_valid_rates() -> Column:
    """Return a predicate for rows where both rates are present and non-negative. An idle port's zeros are valid."""
    return (F.col("rx_rate") >= 0) & (F.col("tx_rate") >= 0)


def drop_counter_resets(deltas: OrderedGroups) -> OrderedGroups:
    """Drop the first row of each series and the rows at which a counter reset."""
    return deltas.where(has_valid_rates())


def lag_features(rates: OrderedGroups) -> OrderedGroups:
    """Add ``rx_rate_lag1`` and ``tx_rate_lag1``, the series' previous rates; null on its first row."""
    return rates.scan(
        rx_rate_lag1=previous_non_null(F.col("rx_rate")),
        tx_rate_lag1=previous_non_null(F.col("tx_rate")),
    )


def compute_valid_rates(series: OrderedGroups) -> OrderedGroups:
    """Compute the rate table: one row per interval in which neither counter decreased."""
    return drop_counter_resets(with_counter_deltas(series))


def build_feature_table(series: OrderedGroups) -> DataFrame:
    """Build the feature rows for training and scoring: valid rates that have a previous valid rate."""
    return drop_incomplete(lag_features(compute_valid_rates(series)).rows, LAG_COLUMNS)


def build_features_since(series: OrderedGroups, offset: int) -> DataFrame:
    """Compute features over the full history and return the rows that arrived after ``offset``."""
    return build_feature_table(series).where(F.col("seq") > offset)


def classify_load(
    df: DataFrame,
    column: str = "rx_rate",
    high: int = HIGH_BYTES,
    congested: int = CONGESTED_BYTES,
) -> DataFrame:
    """Add ``status``: Normal below ``high`` bytes in ``column``, High below ``congested``, else Congested."""
    return df.withColumn(
        "status", load_status_label(F.col(column), high=high, congested=congested)
    )


def with_time_index(rates: DataFrame) -> DataFrame:
    """Sort by switch, port and time, and add ``time_index``, a global zero-based row number in that order."""
    return with_row_number(sort_series(rates), "time_index")
