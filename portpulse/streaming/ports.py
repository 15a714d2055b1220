"""Streaming jobs over timestamped port samples.

All jobs except the port board keep constant-size state per series, so they drop late samples (those
older than one already accepted). ``refresh_rates`` backfills them into the stored rate table later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.functions.clock import HOUR, period_index
from portpulse.functions.load import HIGH_BYTES, is_congested, load_status_label
from portpulse.functions.numeric import exact_sum, compute_counter_rates
from portpulse.models.design import log_transform
from portpulse.models.linear import fit_least_squares
from portpulse.models.moments import Moments
from portpulse.models.scoring import build_status_report
from portpulse.models.store import SavedModel, load_model, save_model
from portpulse.operators.cleaning import filter_usable_samples
from portpulse.operators.ordered import OrderedGroups, previous_non_null
from portpulse.operators.rates import lag_features
from portpulse.schemas import (
    COUNTER_COLUMNS,
    FEATURES_SCHEMA,
    LAG_COLUMNS,
    PORT_STATS_SCHEMA,
    RATE_COLUMNS,
    SERIES_KEY,
)
from portpulse.sources.stored import AppendOnlyTable, VersionedTable, VersionedValue
from portpulse.streaming.runner import Run
from portpulse.streaming.series_state import (
    SeriesState,
    is_new,
    is_new_feature_row,
    is_new_rate,
)

STATUS_REPORTS_SCHEMA = "seq BIGINT, datapath BIGINT, port BIGINT, predicted DOUBLE, actual BIGINT, status STRING"
ALERTS_SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, port BIGINT, rx_rate BIGINT, action STRING"
BOARD_SCHEMA = (
    "datapath BIGINT, port BIGINT, last_seq BIGINT, last_ts TIMESTAMP_NTZ, "
    "rx_rate BIGINT, tx_rate BIGINT, status STRING"
)
WINDOWS_SCHEMA = (
    "datapath BIGINT, window_start TIMESTAMP_NTZ, n_samples BIGINT, "
    "rx_total DECIMAL(38,0), tx_total DECIMAL(38,0), n_congested BIGINT"
)


def stream_features(samples: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Append a feature row for each new sample with valid rates and lags."""
    spark = samples.sparkSession
    state = SeriesState(spark, run, extend=lag_features)
    features_table = AppendOnlyTable(spark, output, FEATURES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state.advance(batch_df, batch_id) as rates_df:
            features_table.append(rates_df.where(is_new_feature_row()), batch_id)

    return run.each_batch(samples, process_batch)


def stream_status(
    samples: DataFrame, output: str, run: Run, model_path: str
) -> StreamingQuery:
    """Append a status report per new feature row using a saved model. Its training history only seeds the state."""
    spark = samples.sparkSession
    state = SeriesState(spark, run, extend=lag_features)
    reports_table = AppendOnlyTable(spark, output, STATUS_REPORTS_SCHEMA)
    saved_model = load_model(spark, model_path)
    should_report = is_new_feature_row() & (F.col("seq") >= saved_model.next_seq)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state.advance(batch_df, batch_id) as rates_df:
            reports_table.append(
                build_status_report(
                    saved_model.model,
                    rates_df.where(should_report),
                    saved_model.thresholds,
                ),
                batch_id,
            )

    return run.each_batch(samples, process_batch)


def _track_alerts(series: OrderedGroups) -> OrderedGroups:
    """Return rows that raise or clear an alert (marked ``flipped``), plus each series' last row with its updated state."""
    congested_twice = is_congested() & F.coalesce(
        is_congested("rx_rate_lag1"), F.lit(False)
    )
    alerting = (
        F.when(~is_new(), F.col("alerting"))
        .when(is_congested() & F.col("twice_before"), True)
        .when(F.col("rx_rate") < HIGH_BYTES, False)
    )
    is_transition = is_new() & (
        F.col("alerting") != F.coalesce("was_alerting", F.lit(False))
    )
    fallback_cols = {
        "congested_twice": "twice_before",
        "alerting": "was_alerting",
        **dict(zip(RATE_COLUMNS, LAG_COLUMNS, strict=True)),
    }
    return (
        lag_features(series)
        .with_columns(
            congested_twice=F.when(~is_new(), F.col("congested_twice")).when(
                is_new_rate(), congested_twice
            )
        )
        .scan(twice_before=previous_non_null(F.col("congested_twice")))
        .with_columns(alerting=alerting)
        .with_columns(is_last=F.lead("ts").over(series.window).isNull())
        .scan(was_alerting=previous_non_null(F.col("alerting")))
        .with_columns(flipped=is_transition)
        .where(F.col("flipped") | F.col("is_last"))
        .with_columns(
            **{
                name: F.coalesce(name, fallback)
                for name, fallback in fallback_cols.items()
            }
        )
    )


def stream_alerts(samples: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Raise an alert when a port is congested for three consecutive intervals; clear it when the port returns to Normal."""
    spark = samples.sparkSession
    state = SeriesState(spark, run, ("congested_twice", "alerting"), _track_alerts)
    alerts_table = AppendOnlyTable(spark, output, ALERTS_SCHEMA)
    action = F.when(F.col("alerting"), "raised").otherwise("cleared")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state.advance(batch_df, batch_id) as alert_state_df:
            alerts_table.append(
                alert_state_df.where("flipped").withColumn("action", action), batch_id
            )

    return run.each_batch(samples, process_batch)


def stream_window_traffic(
    samples: DataFrame, output: str, run: Run, partition_seconds: int = HOUR
) -> StreamingQuery:
    """Maintain per-switch traffic totals over five-minute windows that slide every minute.

    There is no watermark, because a port that lags the others by days must still be counted. Instead,
    the table is partitioned by time and each batch rewrites only the affected partitions.
    """
    spark = samples.sparkSession
    state = SeriesState(spark, run)
    windows_table = VersionedTable(
        spark,
        output,
        WINDOWS_SCHEMA,
        period_index(F.col("window_start"), partition_seconds),
    )
    aggregations = {
        "n_samples": F.count("*"),
        "rx_total": exact_sum(F.col("rx_rate")),
        "tx_total": exact_sum(F.col("tx_rate")),
        "n_congested": F.count_if(is_congested()),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state.advance(batch_df, batch_id) as rates_df:
            increments_df = (
                rates_df.where(is_new_rate())
                .groupBy("datapath", F.window("ts", "1 minute").start.alias("minute"))
                .agg(*(expr.alias(name) for name, expr in aggregations.items()))
                .select(
                    "datapath",
                    F.window("minute", "5 minutes", "1 minute").start.alias(
                        "window_start"
                    ),
                    *aggregations,
                )
            )
            affected_partitions = windows_table.partitions_of(increments_df)
            union_df = increments_df.unionByName(
                windows_table.read(affected_partitions, before=batch_id)
            )
            totals_df = union_df.groupBy("datapath", "window_start").agg(
                *(F.sum(name).alias(name) for name in aggregations)
            )
            windows_table.publish(totals_df, affected_partitions, batch_id)

    return run.each_batch(samples, process_batch)


def stream_refit(samples: DataFrame, output: str, run: Run) -> StreamingQuery:
    """After each batch, refit the least-squares model on all feature rows so far and save it to the file ``output``."""
    spark = samples.sparkSession
    state = SeriesState(spark, run, extend=lag_features)
    moments_state = VersionedValue(spark, run.state_path("moments"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state.advance(batch_df, batch_id) as rates_df:
            moments = Moments.of(log_transform(rates_df.where(is_new_feature_row())))
            if previous_moments := moments_state.read(before=batch_id):
                moments += Moments.from_dict(previous_moments)
            if moments.count:
                save_model(spark, SavedModel(fit_least_squares(moments)), output)
            moments_state.publish(moments.to_dict(), batch_id)

    return run.each_batch(samples, process_batch)


def stream_port_board(
    samples: DataFrame, output: str, run: Run, buckets: int = 16
) -> StreamingQuery:
    """Maintain each port's latest rates and status. The state is its two latest samples, so late data can correct it.

    Switches are hash-partitioned into ``buckets``, and a batch rewrites only the buckets it has samples for. The
    bucket count must not change for an existing checkpoint.
    """
    spark = samples.sparkSession
    bucket = F.pmod(F.hash("datapath"), F.lit(buckets))
    board_table = VersionedTable(spark, output, BOARD_SCHEMA, bucket)
    latest_table = VersionedTable(
        spark, run.state_path("newest"), PORT_STATS_SCHEMA, bucket
    )
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts"), F.desc("seq"))
    row_num = F.row_number().over(latest_first)
    counters = F.struct(*COUNTER_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = latest_table.partitions_of(filter_usable_samples(batch_df))
        candidates_df = filter_usable_samples(batch_df).unionByName(
            latest_table.read(affected_buckets, before=batch_id)
        )
        # Spark applies this top-N limit in each task before the shuffle, so a hot port does not cause skew.
        latest_table.publish(
            candidates_df.withColumn("age", row_num).where(F.col("age") <= 2),
            affected_buckets,
            batch_id,
        )
        ports_df = (
            latest_table.read(affected_buckets)
            .withColumns(
                {"age": row_num, "before": F.lead(counters).over(latest_first)}
            )
            .where(F.col("age") == 1)
            .withColumn("rates", compute_counter_rates(F.col("before"), counters))
            .select(
                *SERIES_KEY,
                F.col("seq").alias("last_seq"),
                F.col("ts").alias("last_ts"),
                "rates.*",
            )
        )
        board_table.publish(
            ports_df.withColumn("status", load_status_label(F.col("rx_rate"))),
            affected_buckets,
            batch_id,
        )

    return run.each_batch(samples, process_batch)
