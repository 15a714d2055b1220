"""Flatten, deduplicate and sessionize the nested port statistics replies that switches send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import MICROS_PER_SECOND, epoch_micros, add_seconds
from portpulse.operators.cleaning import drop_incomplete, drop_management_port
from portpulse.operators.ordered import OrderedGroups, previous_non_null, running_max
from portpulse.operators.timeline import interleave
from portpulse.schemas import COUNTER_COLUMNS, SERIES_KEY


def flatten_port_stats(replies: DataFrame) -> DataFrame:
    """Explode replies into one row per entry, dropping null entries and the management port.

    ``entry_index`` is the entry's original position in the reply, before any entries are dropped.
    """
    entries = replies.select(
        "reply_id", "ts", "datapath", F.posexplode("body").alias("entry_index", "entry")
    )
    reading_cols = (
        F.col("entry.port_no").alias("port"),
        "entry.rx_bytes",
        "entry.tx_bytes",
    )
    readings = entries.where(F.col("entry").isNotNull()).select(
        "reply_id", "entry_index", "ts", "datapath", *reading_cols
    )
    return drop_management_port(readings)


def latest_readings(replies: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the last complete one received for each port and poll."""
    return (
        drop_incomplete(flatten_port_stats(replies))
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.max(F.struct("reply_id", "entry_index", *COUNTER_COLUMNS)).alias("last"))
        .select(*SERIES_KEY, "ts", *(f"last.{name}" for name in COUNTER_COLUMNS))
    )


def merge_reply_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each switch's reply sessions that overlap or are less than ``gap_seconds`` apart.

    Input and output have ``datapath, first_ts, last_ts, n_replies, n_empty``. A single reply is also
    a session, so new replies can be merged incrementally into existing sessions.
    """
    aggregates = (
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in ("n_replies", "n_empty")),
    )
    sessions_by_start = sessions.groupBy("datapath", "first_ts").agg(*aggregates)
    continues_session = F.col("first_ts") < add_seconds(
        F.col("reached_before"), gap_seconds
    )
    return (
        OrderedGroups.of(sessions_by_start, ("datapath",), ("first_ts",), like=sessions)
        .scan(reached=running_max(F.col("last_ts")))
        .scan(reached_before=previous_non_null(F.col("reached")))
        .scan(
            opened=running_max(
                F.when(continues_session, None).otherwise(F.col("first_ts"))
            )
        )
        .rows.groupBy("datapath", F.col("opened").alias("first_ts"))
        .agg(*aggregates)
    )


def join_first_replies(
    events: DataFrame, replies: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Forward as-of join each event to its switch's next reply, adding ``reply_id`` and the latency ``wait_us``.

    Both are null unless that reply arrived within ``timeout_seconds``. Ties are broken by the smallest ID.
    """
    negated_ts = -epoch_micros(F.col("ts"))
    keyed_events, keyed_replies = (
        df.withColumn("countdown", negated_ts) for df in (events, replies)
    )
    deduped_replies = keyed_replies.groupBy("datapath", "countdown").agg(
        F.min("reply_id").alias("seq")
    )
    sources = (keyed_replies.withColumnRenamed("reply_id", "seq"), keyed_events)
    timeline = interleave(
        deduped_replies, keyed_events, ("datapath",), like=sources, time="countdown"
    ).scan(
        answer=previous_non_null(F.when(~F.col("is_row"), F.struct("seq", "countdown")))
    )
    wait_micros = F.col("countdown") - F.col("answer.countdown")
    is_within_timeout = wait_micros <= timeout_seconds * MICROS_PER_SECOND
    return timeline.rows.where("is_row").select(
        *events.columns,
        F.when(is_within_timeout, F.col("answer.seq")).alias("reply_id"),
        F.when(is_within_timeout, wait_micros).alias("wait_us"),
    )
