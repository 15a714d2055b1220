"""Queries that replay the stored tables through a streaming job and return the job's persisted output.

A replay delivers several days of rows per batch, so its time-partitioned tables are partitioned by day, not by hour.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.functions.clock import DAY, epoch_micros
from portpulse.models.design import NotEnoughData, log_transform
from portpulse.models.linear import fit_linear
from portpulse.models.scoring import LIVE_REPORT_SCHEMA
from portpulse.models.store import SavedModel, load_model, save_model
from portpulse.operators.accounting import get_seq_midpoint
from portpulse.operators.cleaning import coerce_numeric
from portpulse.operators.rates import build_feature_table, build_streaming_series
from portpulse.plans.shared_sql import (
    CONNECTION_EVENTS_CTE,
    DATED_FEATURES_CTES,
    REPLY_ENTRIES_CTE,
    LOG_LINES_CTE,
    STATUS_EXPR,
    STREAMED_FEATURES_CTES,
)
from portpulse.schemas import FEATURES_SCHEMA
from portpulse.sources import tables
from portpulse.sources.csv_log import PLAIN, append_counter_log, read_counter_log
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.log_files import explode_file_lines
from portpulse.sources.scratch import new_scratch_path
from portpulse.sources.stored import AppendOnlyTable, read_table
from portpulse.streaming import collector, monitor, ports, replies
from portpulse.streaming.replay import ReplaySource, replay
from portpulse.streaming.runner import Run, await_all


def _samples_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(tables.port_stats(spark, data_dir))


def _events_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(tables.switch_events(spark, data_dir))


def _replies_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(tables.port_replies(spark, data_dir), "reply_id")


def collect_counter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector: write the reply stream to the CSV counter log while tracking the connected switches."""

    def start_collector(
        reply_stream: DataFrame,
        event_stream: DataFrame,
        output_path: str,
        run_config: Run,
    ) -> list[StreamingQuery]:
        return collector.collect(
            reply_stream,
            event_stream,
            f"{output_path}/log",
            f"{output_path}/registry",
            run_config,
        )

    output_path = replay(
        start_collector, _replies_feed(spark, data_dir), _events_feed(spark, data_dir)
    )
    return coerce_numeric(read_counter_log(spark, f"{output_path}/log", PLAIN))


COLLECT_COUNTER_LOG_SQL = f"""WITH {REPLY_ENTRIES_CTE}
SELECT strftime(ts, '%H:%M:%S') AS clock, datapath, port, rx_bytes, tx_bytes FROM entries"""


def live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor: train on the first half of the log, then score the second half as it arrives."""
    log_df = tables.counter_log(spark, data_dir)
    output_dir = new_scratch_path(spark, "monitor")
    is_history = F.col("seq") <= get_seq_midpoint(log_df)
    log_path = f"{output_dir}/log"
    model_path = f"{output_dir}/model.json"
    run_config = Run(f"{output_dir}/checkpoint", poll_seconds=None)
    for batch_df in (log_df.where(is_history), log_df.where(~is_history)):
        append_counter_log(batch_df, log_path)
        await_all(
            monitor.monitor(
                spark, log_path, model_path, output_dir, run_config, numbered=True
            )
        )
    return AppendOnlyTable(spark, f"{output_dir}/reports", LIVE_REPORT_SCHEMA).read()


def stream_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count of each incoming log file, with a running total."""
    file_source = ReplaySource(
        tables.log_files(spark, data_dir), epoch_micros(F.col("modified_at"))
    )
    output_path = replay(
        lambda stream, *args: collector.count_arrivals(
            explode_file_lines(stream), *args
        ),
        file_source,
    )
    return AppendOnlyTable(spark, output_path, collector.ARRIVALS_SCHEMA).read()


STREAM_LOG_ARRIVALS_SQL = f"""WITH {LOG_LINES_CTE}
SELECT file_name, count(*) AS added, sum(count(*)) OVER (ORDER BY modified_at, file_name)::BIGINT AS total_rows
FROM lines GROUP BY modified_at, file_name"""


def stream_switch_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switch registry's changelog, with the number of connected switches after each change."""
    output_path = replay(collector.track_registry, _events_feed(spark, data_dir))
    return AppendOnlyTable(
        spark, f"{output_path}/changes", collector.REGISTRY_CHANGES_SCHEMA
    ).read()


STREAM_SWITCH_REGISTRY_SQL = f"""WITH {CONNECTION_EVENTS_CTE},
changes AS (SELECT * FROM known QUALIFY state <> lag(state, 1, 'DEAD') OVER (PARTITION BY datapath ORDER BY seq))
SELECT seq, ts, datapath, if(state = 'MAIN', 'added', 'removed') AS action,
       sum(if(state = 'MAIN', 1, -1)) OVER (ORDER BY seq)::BIGINT AS n_connected
FROM changes"""


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates and lag features from the sample stream, dropping late-arriving samples."""
    return AppendOnlyTable(
        spark,
        replay(ports.stream_features, _samples_feed(spark, data_dir)),
        FEATURES_SCHEMA,
    ).read()


STREAM_FEATURES_SQL = f"""WITH {STREAMED_FEATURES_CTES}
SELECT seq, ts, datapath, port, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1 FROM features"""


def stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model on the first half of the samples, then score and label the rest as they arrive."""
    source = _samples_feed(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'model')}/linear.json"
    offset = get_seq_midpoint(source.rows)
    history_df = build_feature_table(
        build_streaming_series(source.rows.where(F.col("seq") <= offset))
    )
    save_model(
        spark, SavedModel(fit_linear(log_transform(history_df)), offset + 1), model_path
    )
    output_path = replay(partial(ports.stream_status, model_path=model_path), source)
    return AppendOnlyTable(spark, output_path, ports.STATUS_REPORTS_SCHEMA).read()


def stream_refit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model after every micro-batch and return its final coefficients."""
    model_path = replay(ports.stream_refit, _samples_feed(spark, data_dir))
    if not FileSystem(spark, model_path).exists(model_path):
        raise NotEnoughData
    return load_model(spark, model_path).model.coefficients(spark)


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a port has sustained congestion, and one clear event when it returns to Normal."""
    return AppendOnlyTable(
        spark,
        replay(ports.stream_alerts, _samples_feed(spark, data_dir)),
        ports.ALERTS_SCHEMA,
    ).read()


STREAM_CONGESTION_ALERTS_SQL = f"""WITH {STREAMED_FEATURES_CTES},
signals AS (SELECT *, CASE WHEN count(*) FILTER (rx_rate >= 50000000) OVER last_three = 3 THEN 'raised'
                           WHEN rx_rate < 500000 THEN 'cleared' END AS action
            FROM rates WINDOW last_three AS (PARTITION BY datapath, port ORDER BY seq ROWS 2 PRECEDING))
SELECT seq, ts, datapath, port, rx_rate, action FROM signals WHERE action IS NOT NULL
QUALIFY action <> lag(action, 1, 'cleared') OVER (PARTITION BY datapath, port ORDER BY seq)"""


def stream_port_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a table of each port's latest load and status."""
    return read_table(
        spark, replay(ports.stream_port_board, _samples_feed(spark, data_dir))
    )


STREAM_PORT_BOARD_SQL = f"""WITH {DATED_FEATURES_CTES},
latest AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY datapath, port ORDER BY ts DESC, seq DESC) = 1)
SELECT l.datapath, l.port, seq AS last_seq, l.ts AS last_ts, rx_rate, tx_rate, {STATUS_EXPR} AS status
FROM latest l LEFT JOIN rates USING (seq)"""


def stream_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each switch's traffic and congestion over five-minute sliding windows with a one-minute slide."""
    output_path = replay(
        partial(ports.stream_window_traffic, partition_seconds=DAY),
        _samples_feed(spark, data_dir),
    )
    total_cols = {
        name: F.col(name).try_cast("long") for name in ("rx_total", "tx_total")
    }
    return read_table(spark, output_path).withColumns(total_cols)


STREAM_WINDOW_TRAFFIC_SQL = f"""WITH {STREAMED_FEATURES_CTES}
SELECT datapath, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS n_samples,
       try_cast(sum(rx_rate) AS BIGINT) AS rx_total, try_cast(sum(tx_rate) AS BIGINT) AS tx_total,
       count(*) FILTER (rx_rate >= 50000000) AS n_congested
FROM (SELECT *, unnest(range(5)) AS back FROM rates) GROUP BY ALL"""


def stream_reply_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each switch's poll replies to expose the gaps in which it did not respond."""
    job = partial(replies.stream_stretches, partition_seconds=DAY)
    return read_table(spark, replay(job, _replies_feed(spark, data_dir)))


STREAM_REPLY_SESSIONS_SQL = """WITH once AS (
    SELECT DISTINCT reply_id, ts, datapath, coalesce(len(body), 0) = 0 AS is_empty FROM port_replies),
marked AS (SELECT *, ts >= lag(ts) OVER (PARTITION BY datapath ORDER BY ts) + INTERVAL 15 SECOND AS opens FROM once),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY datapath ORDER BY ts) AS stretch FROM marked)
SELECT datapath, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_replies, count(*) FILTER (is_empty) AS n_empty
FROM numbered GROUP BY datapath, stretch"""


def stream_first_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each connect event to the switch's first reply, to detect switches that connect but do not respond."""
    job = partial(replies.stream_first_replies, partition_seconds=DAY)
    return read_table(
        spark,
        replay(job, _events_feed(spark, data_dir), _replies_feed(spark, data_dir)),
    )


STREAM_FIRST_REPLY_SQL = f"""WITH {CONNECTION_EVENTS_CTE}
SELECT seq, e.datapath, e.ts, reply_id, epoch_us(r.ts) - epoch_us(e.ts) AS wait_us
FROM known e LEFT JOIN port_replies r ON r.datapath = e.datapath AND r.ts BETWEEN e.ts AND e.ts + INTERVAL 10 SECOND
WHERE state = 'MAIN' QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r.ts, reply_id) = 1"""
