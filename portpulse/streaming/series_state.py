"""Per-series state for computing rates and lags across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.operators.cleaning import filter_usable_samples
from portpulse.operators.ordered import OrderedGroups
from portpulse.operators.rates import (
    with_counter_deltas,
    drop_late_samples,
    has_valid_rates,
)
from portpulse.schemas import (
    BEFORE_FIRST_SEQ,
    COUNTER_COLUMNS,
    RATE_COLUMNS,
    SERIES_KEY,
)
from portpulse.sources.scratch import cached
from portpulse.sources.stored import VersionedTable
from portpulse.streaming.runner import Run

_STATE = (
    "datapath BIGINT, port BIGINT, ts TIMESTAMP_NTZ, "
    "rx_bytes BIGINT, tx_bytes BIGINT, last_rx_rate BIGINT, last_tx_rate BIGINT"
)


def is_new() -> Column:
    """Match current-batch rows from ``SeriesState.advance``. State rows have a null ``seq``, so they sort first."""
    return F.col("seq").isNotNull()


def is_new_rate() -> Column:
    """Match current-batch rows with valid rates."""
    return is_new() & F.col("rx_rate").isNotNull()


def is_new_feature_row() -> Column:
    """Match current-batch rows with valid rates and lags."""
    return is_new_rate() & F.col("rx_rate_lag1").isNotNull()


class SeriesState:
    """State store with one row per series: last accepted sample, last valid rates and job-specific boolean ``flags``.

    ``extend`` adds job-specific columns, such as lags or the flags, to a batch's rates. State never
    expires, however long a series is inactive.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        flags: Sequence[str] = (),
        extend: Callable[[OrderedGroups], OrderedGroups] = lambda series: series,
    ) -> None:
        self._flags, self._extend = flags, extend
        schema = ", ".join([_STATE, *(f"{flag} BOOLEAN" for flag in flags)])
        self._table = VersionedTable(spark, run.state_path("series"), schema)

    @contextmanager
    def advance(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield each series' state row and accepted samples, then commit the new state if the block succeeds.

        Invalid sample rates are set to null so that scans skip them.
        """
        state_df = self._table.read(before=batch_id)
        union_df = filter_usable_samples(batch_df).unionByName(
            state_df, allowMissingColumns=True
        )
        accepted = drop_late_samples(
            OrderedGroups.of(union_df, SERIES_KEY, ("seq",), like=batch_df)
        )
        valid_rates = {
            rate: F.when(has_valid_rates(), F.col(rate)).otherwise(
                F.col(f"last_{rate}")
            )
            for rate in RATE_COLUMNS
        }
        series = self._extend(
            with_counter_deltas(accepted, "ts").with_columns(**valid_rates)
        )
        with cached(
            series.rows.drop("newest_ts", "since", "last_rx_rate", "last_tx_rate")
        ) as rows:
            yield rows
            self._table.publish(self._latest_values(rows), version=batch_id)

    def _latest_values(self, rows: DataFrame) -> DataFrame:
        arrival_order = F.coalesce("seq", F.lit(BEFORE_FIRST_SEQ))

        def last_non_null(name: str) -> Column:
            return F.max_by(name, F.when(F.col(name).isNotNull(), arrival_order))

        return rows.groupBy(*SERIES_KEY).agg(
            *(
                last_non_null(name).alias(name)
                for name in ("ts", *COUNTER_COLUMNS, *self._flags)
            ),
            *(last_non_null(rate).alias(f"last_{rate}") for rate in RATE_COLUMNS),
        )
