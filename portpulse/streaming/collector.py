"""Collector streaming jobs: log replies, track connected switches and count rows in incoming log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.operators.cleaning import format_clock
from portpulse.operators.log_lines import count_lines_per_file
from portpulse.operators.ordered import OrderedGroups, running_sum
from portpulse.operators.replies import flatten_port_stats
from portpulse.operators.switches import (
    SWITCH_KEY,
    connection_events,
    keep_state_changes,
    latest_events,
)
from portpulse.sources.csv_log import CSV_OPTIONS, PLAIN, format_log_lines
from portpulse.sources.scratch import cached
from portpulse.sources.stored import AppendOnlyTable, VersionedTable, VersionedValue
from portpulse.streaming.runner import Run

REGISTRY_SCHEMA = "datapath BIGINT"
REGISTRY_CHANGES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, action STRING, n_connected BIGINT"
)
ARRIVALS_SCHEMA = "file_name STRING, added BIGINT, total_rows BIGINT"


def collect(
    replies: DataFrame, events: DataFrame, log_path: str, registry_path: str, run: Run
) -> list[StreamingQuery]:
    """Append every reading to a plain CSV log and maintain a table of connected switches.

    Spark's file sink commits each batch exactly once, so a restart neither drops nor duplicates lines.
    """
    lines = format_log_lines(format_clock(flatten_port_stats(replies)), PLAIN)
    log_writer = lines.writeStream.format("csv").options(path=log_path, **CSV_OPTIONS)
    registry_table = VersionedTable(events.sparkSession, registry_path, REGISTRY_SCHEMA)
    registry_writer = (
        latest_events(events)
        .writeStream.outputMode("complete")
        .foreachBatch(
            lambda switches_df, _: registry_table.publish(
                switches_df.where("connected")
            )
        )
    )
    return [
        run.branch("log").start(log_writer),
        run.branch("registry").start(registry_writer),
    ]


def track_registry(events: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Maintain connected switches in ``output/registry``; append each change and the new count to ``output/changes``."""
    registry_table = VersionedTable(
        events.sparkSession, f"{output}/registry", REGISTRY_SCHEMA
    )
    changes_table = AppendOnlyTable(
        events.sparkSession, f"{output}/changes", REGISTRY_CHANGES_SCHEMA
    )
    delta = F.when(F.col("connected"), 1).otherwise(-1)
    action = F.when(F.col("connected"), "added").otherwise("removed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Registered switches have a null seq, so they sort before the batch's events.
        registered_df = registry_table.read(before=batch_id).withColumn(
            "connected", F.lit(True)
        )
        timeline_df = connection_events(batch_df).unionByName(
            registered_df, allowMissingColumns=True
        )
        with cached(
            keep_state_changes(OrderedGroups.of(timeline_df, SWITCH_KEY, ("seq",))).rows
        ) as transitions_df:
            with_counts = OrderedGroups.of(
                transitions_df, (), ("seq", *SWITCH_KEY)
            ).scan(n_connected=running_sum(delta))
            changes_table.append(
                with_counts.rows.where(F.col("seq").isNotNull()).withColumn(
                    "action", action
                ),
                batch_id,
            )
            net_delta_df = transitions_df.groupBy(*SWITCH_KEY).agg(
                F.sum(delta).alias("steps")
            )
            registry_table.publish(
                net_delta_df.where(F.col("steps") > 0), version=batch_id
            )

    return run.each_batch(events, process_batch)


def count_arrivals(lines: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Append each log file's raw row count and the running total to ``output``."""
    counts_table = AppendOnlyTable(lines.sparkSession, output, ARRIVALS_SCHEMA)
    total_state = VersionedValue(lines.sparkSession, run.state_path("total"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_total = total_state.read(before=batch_id, default=0)
        counts_table.append(count_lines_per_file(batch_df, previous_total), batch_id)
        new_total = counts_table.read(batch_id).agg(F.max("total_rows")).collect()[0][0]
        total_state.publish(new_total or previous_total, batch_id)

    return run.each_batch(lines, process_batch)
