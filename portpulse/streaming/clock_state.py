"""Incremental feature computation for the time-of-day log.

The log has no dates, so a new row may sort before existing rows. Each row gets the features that
cleaning the full log would have produced when it arrived. This does not require a full scan: adjacent
rows depend on a contiguous time range only through its ``first`` and ``last`` counters and its last
valid ``inner`` rates. This partial aggregate is called a *cell*. For each series, the state holds one
cell per second and one summary cell per *period* of the day, so its size is bounded. A batch loads
only the cells of the series it contains and appends the ones it changed.

When a series' new rows arrive in time order, as they do within a single poll, none sorts before an
earlier arrival, so a window over the series' cells computes all their features. Only out-of-order
series are replayed row by row. Hot series are split into slices (the ``turn`` column) that are
processed in parallel; each slice receives a snapshot of the cells as of the end of the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portpulse.functions.numeric import compute_counter_rates
from portpulse.operators.ordered import OrderedGroups
from portpulse.operators.slicing import SLICE, UNSLICED
from portpulse.schemas import COUNTER_COLUMNS, LAG_COLUMNS, RATE_COLUMNS, SERIES_KEY
from portpulse.sources.scratch import BROADCAST_ROWS, materialize
from portpulse.sources.stored import VersionedTable
from portpulse.streaming.clock_tasks import MEASURED_SCHEMA, measure_arrivals
from portpulse.streaming.runner import Run

_CELL = (*SERIES_KEY, "second_of_day", "first", "last", "inner")
_COUNTER_PAIR = "STRUCT<rx_bytes: BIGINT, tx_bytes: BIGINT>"
_RATE_PAIR = "STRUCT<rx_rate: BIGINT, tx_rate: BIGINT>"
_STATE = (
    "datapath BIGINT, port BIGINT, second_of_day INT, "
    f"first {_COUNTER_PAIR}, last {_COUNTER_PAIR}, inner {_RATE_PAIR}, is_summary BOOLEAN, batch_id BIGINT"
)
# Stored cells sort before every slice.
_STORED_TURN = UNSLICED - 1
# Partition key for the summary cells of all periods.
_SUMMARIES = -1


class ClockState:
    """State store for each series' cells, partitioned by period. ``period_seconds`` must not change for a checkpoint."""

    def __init__(self, spark: SparkSession, run: Run, period_seconds: int) -> None:
        self._period = F.floor(F.col("second_of_day") / period_seconds)
        self._period_start = (self._period * period_seconds).cast("int")
        self._partition = F.when(F.col("is_summary"), _SUMMARIES).otherwise(
            self._period
        )
        self._table = VersionedTable(
            spark, run.state_path("clock"), _STATE, self._partition
        )

    @contextmanager
    def advance(self, samples: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the feature rows for a batch's valid ``samples``, then commit their cells if the block succeeds."""
        series_df = materialize(self._describe_series(samples))
        series_periods_df = series_df.select(
            F.explode("periods").alias("period"), "in_order"
        )
        stats_df = series_periods_df.agg(
            F.count("*"), F.collect_set("period"), F.every("in_order")
        )
        n_series, batch_periods, all_in_order = stats_df.first()
        series_df = series_df.drop("periods").hint(
            "broadcast" if n_series <= BROADCAST_ROWS else "merge"
        )
        stored_df = self._table.read(
            {*batch_periods, _SUMMARIES}, before=batch_id
        ).join(series_df, list(SERIES_KEY), "left_semi")
        state_df = materialize(
            _latest_cells(
                stored_df.where(F.col("is_summary") != self._period.isin(batch_periods))
            )
        )

        counters = F.struct(*COUNTER_COLUMNS)
        cells = samples.withColumns(
            {"first": counters, "last": counters, "inner": F.lit(None).cast(_RATE_PAIR)}
        )
        new_cells = OrderedGroups.of(cells.select(*_CELL, "seq"), SERIES_KEY, ("seq",))
        if new_cells.sliced:
            replay_df, seconds = _build_replay_input(new_cells, state_df)
            yield _replay(replay_df)
        else:
            union_df = new_cells.rows.withColumn(
                "is_summary", F.lit(False)
            ).unionByName(state_df, allowMissingColumns=True)
            merged_df = _merge(
                union_df.where("NOT is_summary"), ("second_of_day",), "seq"
            )
            seconds = merged_df.select(
                *_CELL, F.col("seq").isNotNull().alias("changed")
            )
            yield (
                _in_clock_order(union_df)
                if all_in_order
                else _filter_in_order_cells(union_df.join(series_df, list(SERIES_KEY)))
            )
        self._table.append(
            self._changes(seconds, batch_id),
            {*batch_periods, _SUMMARIES},
            batch_id,
            _latest_cells,
        )

    def _describe_series(self, samples: DataFrame) -> DataFrame:
        """Return each series' ``periods`` and an ``in_order`` flag for whether its samples arrived in time order."""
        seconds = samples.groupBy(*SERIES_KEY, "second_of_day").agg(
            F.min("seq").alias("low"), F.max("seq").alias("high")
        )
        is_out_of_order = F.col("low") < F.lag("high").over(
            Window.partitionBy(*SERIES_KEY).orderBy("second_of_day")
        )
        return (
            seconds.withColumn("overtaken", is_out_of_order)
            .groupBy(*SERIES_KEY)
            .agg(
                F.collect_set(self._period).alias("periods"),
                (F.count_if("overtaken") == 0).alias("in_order"),
            )
        )

    def _changes(self, seconds: DataFrame, batch_id: int) -> DataFrame:
        """Build the state rows to append from the updated per-second cells of the affected periods."""
        summaries_df = _merge(seconds, (self._period,), "second_of_day").withColumns(
            {"second_of_day": self._period_start, "is_summary": F.lit(True)}
        )
        changes_df = (
            seconds.where("changed")
            .withColumn("is_summary", F.lit(False))
            .unionByName(summaries_df)
        )
        output_df = changes_df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "partition": self._partition}
        )
        return output_df.hint("rebalance", "partition")


def _latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each stored cell."""
    window = Window.partitionBy(*SERIES_KEY, "second_of_day", "is_summary").orderBy(
        F.desc("batch_id")
    )
    return (
        cells.withColumn("age", F.row_number().over(window))
        .where("age = 1")
        .drop("age")
    )


def _in_clock_order(cells: DataFrame) -> DataFrame:
    """Compute feature rows for samples that arrived in time order. Stored cells have a null ``seq``."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("second_of_day", "seq")
    rates = F.coalesce("inner", compute_counter_rates(F.col("before"), F.col("first")))
    lags = F.last("rates", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rates_df = (
        cells.withColumn("before", F.lag("last").over(window))
        .withColumn("rates", rates)
        .withColumn("lags", lags)
    )
    features_df = rates_df.dropna(subset=["seq", "rates", "lags"]).select(
        "seq", *SERIES_KEY, "rates.*", "lags.*"
    )
    return features_df.toDF("seq", *SERIES_KEY, *RATE_COLUMNS, *LAG_COLUMNS)


def _filter_in_order_cells(cells: DataFrame) -> DataFrame:
    """Compute feature rows with a window for ``in_order`` series and by row-by-row replay for the rest."""
    replayed_df = _replay(
        cells.where("NOT in_order").withColumn("turn", F.lit(UNSLICED))
    )
    return _in_clock_order(cells.where("in_order")).unionByName(replayed_df)


def _build_replay_input(
    new_cells: OrderedGroups, state_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_replay`` input and the updated cells of the affected periods for a batch with hot series.

    Each slice that updates a cell creates a new version of it.
    """
    incoming_df = new_cells.frame.withColumnRenamed(SLICE, "turn")
    stored_df = state_df.withColumn("turn", F.lit(_STORED_TURN))
    seconds, summaries_df = (
        stored_df.where(cond).select(*_CELL, "turn")
        for cond in ("NOT is_summary", "is_summary")
    )
    updates_df = _merge(incoming_df, ("second_of_day", "turn"), "seq").drop("seq")
    versions_df = materialize(
        _accumulate_cells(updates_df.unionByName(seconds), ("second_of_day",), "turn")
    )

    # Safe to broadcast: one row per sliced series, which is bounded by the number of slice boundaries.
    hot_df = (
        incoming_df.where(new_cells.is_hot)
        .groupBy(*SERIES_KEY)
        .agg(F.min("turn").alias("low"), F.max("turn").alias("high"))
    )
    valid_from = F.greatest(F.col("turn") + 1, "low")
    valid_to = F.coalesce("next_at", "high", F.lit(UNSLICED))
    snapshots_df = (
        versions_df.unionByName(summaries_df, allowMissingColumns=True)
        .join(F.broadcast(hot_df), list(SERIES_KEY), "left")
        .where(valid_from <= valid_to)
        .select(*_CELL, F.explode(F.sequence(valid_from, valid_to)).alias("turn"))
    )
    latest_df = versions_df.where(F.isnull("next_at")).select(
        *_CELL, (F.col("turn") != _STORED_TURN).alias("changed")
    )
    return incoming_df.unionByName(snapshots_df, allowMissingColumns=True), latest_df


def _accumulate_cells(
    cells: DataFrame, group_cols: Sequence[Column | str], order: str
) -> DataFrame:
    """Cumulatively merge the cells of each group; ``next_at`` is the next cell's ``order`` value."""
    window = Window.partitionBy(*SERIES_KEY, *group_cols).orderBy(order)
    rates_df = cells.withColumn("before", F.lag("last").over(window)).withColumn(
        "inner",
        F.coalesce("inner", compute_counter_rates(F.col("before"), F.col("first"))),
    )
    return rates_df.drop("before").withColumns(
        {
            "first": F.first("first").over(window),
            "inner": F.last("inner", ignorenulls=True).over(window),
            "next_at": F.lead(order).over(window),
        }
    )


def _merge(
    cells: DataFrame, group_cols: Sequence[Column | str], order: str
) -> DataFrame:
    """Merge each group into a single cell."""
    return (
        _accumulate_cells(cells, group_cols, order)
        .where(F.isnull("next_at"))
        .drop("next_at")
    )


def _replay(replay_df: DataFrame) -> DataFrame:
    """Compute feature rows by replaying each slice's samples. State cells have a null ``seq``, so they sort first."""
    order = (*SERIES_KEY, "turn", "seq", "second_of_day")
    struct_fields = {
        "first": COUNTER_COLUMNS,
        "last": COUNTER_COLUMNS,
        "inner": RATE_COLUMNS,
    }
    flat_cols = (
        F.col(struct)[name].alias(f"{struct}_{name}")
        for struct, names in struct_fields.items()
        for name in names
    )
    flat_df = replay_df.select(*order, *flat_cols)
    schema = ", ".join(f"{name} BIGINT" for name in MEASURED_SCHEMA.names)
    return (
        flat_df.repartition(*SERIES_KEY, "turn")
        .sortWithinPartitions(*order)
        .mapInArrow(measure_arrivals, schema)
    )
