"""Analyze switch connection events, on their own and in combination with port samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, micros_between
from portpulse.functions.numeric import exact_sum
from portpulse.operators.cleaning import drop_incomplete, filter_usable_samples
from portpulse.operators.ordered import OrderedGroups, previous_non_null
from portpulse.operators.rates import build_sample_series, compute_valid_rates
from portpulse.operators.timeline import interleave, split_at_midnight, trailing_window
from portpulse.schemas import CONNECTED, DISCONNECTED, POLL_SECONDS

SWITCH_KEY = ("datapath",)


def connection_events(events: DataFrame) -> DataFrame:
    """Return connect and disconnect events with a non-null switch ID, with the state as a boolean ``connected``."""
    state = F.col("state")
    valid_df = events.where(
        F.col("datapath").isNotNull() & state.isin(CONNECTED, DISCONNECTED)
    )
    return valid_df.select(
        "seq", "ts", "datapath", (state == CONNECTED).alias("connected")
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return each switch's latest connection event by arrival order. Also supports streaming DataFrames."""
    return (
        connection_events(events)
        .groupBy(*SWITCH_KEY)
        .agg(
            F.max("seq").alias("last_seq"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.max_by("connected", "seq").alias("connected"),
        )
    )


def active_switches(events: DataFrame) -> DataFrame:
    """Return the switches to poll: those whose latest event by arrival order is a connect."""
    return latest_events(events).where("connected").drop("connected")


def keep_state_changes(events: OrderedGroups) -> OrderedGroups:
    """Drop events that repeat a switch's state. Switches start disconnected, so the remaining events alternate."""
    was_connected = F.coalesce("was_connected", F.lit(False))
    return events.scan(was_connected=previous_non_null(F.col("connected"))).where(
        F.col("connected") != was_connected
    )


def _state_changes(events: DataFrame) -> OrderedGroups:
    return keep_state_changes(
        OrderedGroups.of(connection_events(events), SWITCH_KEY, ("ts", "seq"))
    )


def _aggregate_sessions(timeline: OrderedGroups, *aggs: Column) -> DataFrame:
    """Sessionize the timeline, aggregating the rows from each connect event through the next disconnect."""
    connected = F.col("connected")
    start_seq = F.when(connected, F.col("seq")).when(
        F.col("change.connected"), F.col("change.seq")
    )
    return (
        timeline.scan(
            change=previous_non_null(
                F.when(connected.isNotNull(), F.struct("seq", "connected"))
            )
        )
        .rows.groupBy(start_seq.alias("start_seq"), *SWITCH_KEY)
        .agg(
            F.min(F.when(connected, F.col("ts"))).alias("started_at"),
            F.min(F.when(~connected, F.col("ts"))).alias("ended_at"),
            *aggs,
        )
        .where(F.col("start_seq").isNotNull())
    )


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per switch session, from connect to disconnect; ``ended_at`` is null for open sessions."""
    return _aggregate_sessions(_state_changes(events))


def session_traffic(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ``sessions`` with interval counts and byte totals from start (inclusive) to end (exclusive)."""
    polls = (
        compute_valid_rates(build_sample_series(samples))
        .rows.groupBy(*SWITCH_KEY, "ts")
        .agg(
            F.count("*").alias("n_samples"),
            exact_sum(F.col("rx_rate")).alias("rx_total"),
            exact_sum(F.col("tx_rate")).alias("tx_total"),
        )
    )
    timeline = interleave(
        _state_changes(events).rows, polls, SWITCH_KEY, like=(events, samples)
    )
    totals = (
        F.zeroifnull(F.sum(name)).try_cast("long").alias(name)
        for name in ("n_samples", "rx_total", "tx_total")
    )
    return _aggregate_sessions(timeline, *totals)


def daily_availability(events: DataFrame) -> DataFrame:
    """Compute each switch's uptime per date. Open sessions are closed at the latest event of any kind."""
    max_ts = events.agg(F.max("ts")).scalar()
    closed_sessions = sessions(events).withColumn(
        "ended_at", F.coalesce("ended_at", max_ts)
    )
    return (
        split_at_midnight(closed_sessions, "started_at", "ended_at")
        .groupBy(*SWITCH_KEY, F.col("day").alias("up_date"))
        .agg(
            F.sum(micros_between(F.col("started_at"), F.col("ended_at"))).alias(
                "connected_us"
            ),
            F.count("*").alias("n_sessions"),
        )
        .withColumn("availability", F.col("connected_us") / (DAY * MICROS_PER_SECOND))
    )


def flapping_switches(
    events: DataFrame, window_seconds: int = 10 * MINUTE, min_disconnects: int = 3
) -> DataFrame:
    """Return switches that disconnected at least ``min_disconnects`` times within ``window_seconds``."""
    disconnects = _state_changes(events).where(~F.col("connected"))
    return (
        trailing_window(
            disconnects, window_seconds, sums={"burst": F.lit(1)}, maxima={}
        )
        .groupBy(*SWITCH_KEY)
        .agg(
            F.count("*").alias("n_disconnects"),
            F.max("burst").alias("worst_burst"),
            F.min_by("ts", F.struct(-F.col("burst"), "ts")).alias("worst_at"),
        )
        .where(F.col("worst_burst") >= min_disconnects)
    )


def poll_gaps(
    samples: DataFrame, events: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Return the gaps in which a switch missed polls, flagging those that contain a disconnect event."""
    polls = drop_incomplete(samples.select(*SWITCH_KEY, "ts")).distinct()
    disconnects = connection_events(events).where(~F.col("connected"))
    is_poll, ts = F.col("is_row"), F.col("ts")
    timeline = interleave(
        disconnects, polls, SWITCH_KEY, like=(disconnects, samples)
    ).scan(
        gap_start=previous_non_null(F.when(is_poll, ts)),
        last_loss=previous_non_null(F.when(~is_poll, ts)),
    )
    poll_us = poll_seconds * MICROS_PER_SECOND
    missed_polls = (
        F.call_function(
            "div", micros_between(F.col("gap_start"), ts) + poll_us // 2, F.lit(poll_us)
        )
        - 1
    )
    return timeline.rows.where(is_poll & (missed_polls >= 1)).select(
        *SWITCH_KEY,
        "gap_start",
        ts.alias("gap_end"),
        missed_polls.alias("missed_polls"),
        F.coalesce(F.col("last_loss") >= F.col("gap_start"), F.lit(False)).alias(
            "disconnected"
        ),
    )


def samples_by_state(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Count each switch's samples by its connection state as of the sample time."""
    polls = filter_usable_samples(samples).groupBy(*SWITCH_KEY, "ts").count()
    timeline = interleave(
        connection_events(events), polls, SWITCH_KEY, like=(events, samples)
    )
    state = F.col("state")

    def count_samples_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        timeline.scan(state=previous_non_null(F.col("connected")))
        .rows.where("is_row")
        .groupBy(*SWITCH_KEY)
        .agg(
            count_samples_if(state).alias("n_connected"),
            count_samples_if(~state).alias("n_disconnected"),
            count_samples_if(state.isNull()).alias("n_unknown"),
            F.min(F.when(~state, F.col("ts"))).alias("first_disconnected"),
        )
    )
