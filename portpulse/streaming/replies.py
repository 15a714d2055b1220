"""Streaming jobs over switch replies.

These jobs accept arbitrarily late replies, so they cannot use watermarks. Their tables are partitioned
by time instead. Each batch appends to the table of seen replies, processes only the switches it
contains, and rewrites only the output partitions with changed rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.functions.clock import HOUR, period_index, add_seconds
from portpulse.operators.replies import join_first_replies, merge_reply_sessions
from portpulse.operators.switches import connection_events
from portpulse.schemas import POLL_SECONDS
from portpulse.sources.scratch import broadcast_if_small, cached
from portpulse.sources.stored import VersionedTable
from portpulse.streaming.runner import Run

REPLY_SESSIONS_SCHEMA = "datapath BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, n_replies BIGINT, n_empty BIGINT"
FIRST_REPLIES_SCHEMA = (
    "seq BIGINT, datapath BIGINT, ts TIMESTAMP_NTZ, reply_id BIGINT, wait_us BIGINT"
)
_SEEN_REPLIES_SCHEMA = "reply_id BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT"
_SWITCH_BUCKETS = 4


def _output_partition(time_col: str, period_seconds: int) -> Column:
    """Return a row's output partition key. Floor-dividing it by the bucket count recovers the period."""
    return period_index(F.col(time_col), period_seconds) * _SWITCH_BUCKETS + F.pmod(
        F.hash("datapath"), F.lit(_SWITCH_BUCKETS)
    )


def _switch_time_ranges(df: DataFrame) -> DataFrame:
    """Return each switch's ``earliest`` and ``latest`` timestamp, with a broadcast hint if the result is small."""
    return broadcast_if_small(
        df.groupBy("datapath").agg(
            F.min("ts").alias("earliest"), F.max("ts").alias("latest")
        )
    )


def stream_stretches(
    replies: DataFrame,
    output: str,
    run: Run,
    silence_seconds: int = 3 * POLL_SECONDS,
    partition_seconds: int = HOUR,
) -> StreamingQuery:
    """Sessionize each switch's replies with ``silence_seconds`` as the session gap. A late reply may merge two sessions."""
    spark = replies.sparkSession
    seen_table = VersionedTable(
        spark,
        run.state_path("seen"),
        _SEEN_REPLIES_SCHEMA,
        period_index(F.col("ts"), partition_seconds),
    )
    sessions_table = VersionedTable(
        spark,
        output,
        REPLY_SESSIONS_SCHEMA,
        _output_partition("last_ts", partition_seconds),
    )
    is_empty = F.coalesce(F.array_size("body"), F.lit(0)) == 0
    input_stream = replies.select(
        "reply_id", "ts", "datapath", is_empty.cast("long").alias("n_empty")
    )
    may_extend = (
        add_seconds(F.col("last_ts"), silence_seconds) > F.col("earliest")
    ) & (F.col("first_ts") < add_seconds(F.col("latest"), silence_seconds))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_periods = seen_table.partitions_of(batch_df)
        seen_df = seen_table.read(batch_periods, before=batch_id)
        with cached(
            batch_df.distinct().join(seen_df, "reply_id", "left_anti")
        ) as new_replies_df:
            # A reply can only affect sessions that end after its timestamp minus the session gap.
            min_period = min(batch_periods, default=math.inf) - math.ceil(
                silence_seconds / partition_seconds
            )
            candidate_partitions = {
                key
                for key in sessions_table.partitions(before=batch_id)
                if key // _SWITCH_BUCKETS >= min_period
            }
            ranges_df = _switch_time_ranges(new_replies_df)
            affected_df = (
                sessions_table.read(candidate_partitions, before=batch_id)
                .join(ranges_df, "datapath")
                .where(may_extend)
            )
            new_sessions_df = new_replies_df.selectExpr(
                "datapath",
                "ts AS first_ts",
                "ts AS last_ts",
                "1 AS n_replies",
                "n_empty",
            )
            unmerged_df = new_sessions_df.unionByName(
                affected_df.select(*new_sessions_df.columns)
            )
            # A merged session takes its end time from one of its inputs, so it falls in one of their partitions.
            affected_partitions = sessions_table.partitions_of(unmerged_df)
            unchanged_df = sessions_table.read(
                affected_partitions, before=batch_id
            ).join(ranges_df, "datapath", "left")
            unchanged_df = unchanged_df.where(
                ~F.coalesce(may_extend, F.lit(False))
            ).select(*new_sessions_df.columns)
            sessions_table.publish(
                merge_reply_sessions(unmerged_df, silence_seconds).unionByName(
                    unchanged_df
                ),
                affected_partitions,
                batch_id,
            )
            seen_table.append(new_replies_df, batch_periods, batch_id)

    return run.each_batch(input_stream, process_batch)


def stream_first_replies(
    events: DataFrame,
    replies: DataFrame,
    output: str,
    run: Run,
    patience_seconds: int = 2 * POLL_SECONDS,
    partition_seconds: int = HOUR,
) -> StreamingQuery:
    """Incrementally join each connection event to its switch's first reply, regardless of which arrives first."""
    spark = events.sparkSession
    seen_table = VersionedTable(
        spark,
        run.state_path("seen"),
        _SEEN_REPLIES_SCHEMA,
        period_index(F.col("ts"), partition_seconds),
    )
    matches_table = VersionedTable(
        spark, output, FIRST_REPLIES_SCHEMA, _output_partition("ts", partition_seconds)
    )
    connections_df = (
        connection_events(events).where("connected").select("seq", "datapath", "ts")
    )
    input_stream = connections_df.unionByName(
        replies.select("reply_id", "ts", "datapath"), allowMissingColumns=True
    )
    period_offsets = range(math.ceil(patience_seconds / partition_seconds) + 1)
    event_in_range = F.col("ts").between(
        add_seconds(F.col("earliest"), -patience_seconds), F.col("latest")
    )
    reply_in_range = F.col("ts").between(
        F.col("earliest"), add_seconds(F.col("latest"), patience_seconds)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_periods = seen_table.partitions_of(batch_df)
        new_replies_df = batch_df.where(F.col("reply_id").isNotNull())
        seen_table.append(
            new_replies_df, batch_periods, batch_id, compact=DataFrame.distinct
        )

        event_periods = {
            period - offset for period in batch_periods for offset in period_offsets
        }
        candidate_partitions = {
            key
            for key in matches_table.partitions(before=batch_id)
            if key // _SWITCH_BUCKETS in event_periods
        }
        affected_df = (
            matches_table.read(candidate_partitions, before=batch_id)
            .join(_switch_time_ranges(new_replies_df), "datapath")
            .where(event_in_range)
        )
        new_events_df = batch_df.where(F.col("seq").isNotNull()).drop("reply_id")
        with cached(
            new_events_df.unionByName(affected_df.select(*new_events_df.columns))
        ) as pending_df:
            replies_df = seen_table.read(
                {
                    period + offset
                    for period in event_periods
                    for offset in period_offsets
                }
            )
            replies_df = (
                replies_df.join(_switch_time_ranges(pending_df), "datapath")
                .where(reply_in_range)
                .select(*replies_df.columns)
            )
            affected_partitions = matches_table.partitions_of(pending_df)
            unchanged_df = matches_table.read(
                affected_partitions, before=batch_id
            ).join(pending_df, "seq", "left_anti")
            matches_table.publish(
                join_first_replies(
                    pending_df, replies_df, patience_seconds
                ).unionByName(unchanged_df),
                affected_partitions,
                batch_id,
            )

    return run.each_batch(input_stream, process_batch)
