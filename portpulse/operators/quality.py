"""Data quality checks for incomplete, duplicate and late samples, counter resets and unused ports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import MINUTE, micros_between, add_seconds
from portpulse.operators.cleaning import is_complete
from portpulse.operators.ordered import OrderedGroups, previous_non_null, running_max
from portpulse.operators.rates import with_counter_deltas
from portpulse.schemas import COUNTER_COLUMNS, SAMPLE_FIELDS, SERIES_KEY
from portpulse.sources.scratch import broadcast_if_small, materialize


def series_quality(samples: DataFrame) -> DataFrame:
    """Count the incomplete, duplicate and late rows per series, including null keys and management ports.

    A row is late if a row with a later ``ts`` arrived before it, and a duplicate if an identical reading did.
    """
    is_late = F.col("ts") < F.col("newest")
    reading_stats = (
        OrderedGroups.of(samples, SERIES_KEY, ("seq",))
        .scan(newest=running_max(F.col("ts")))
        .rows.groupBy(*SERIES_KEY, "ts", *COUNTER_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_complete(SAMPLE_FIELDS)).alias("n_incomplete"),
            (F.count("*") - 1).alias("n_repeated"),
            F.count_if(is_late).alias("n_late"),
            F.max(
                F.when(is_late, micros_between(F.col("ts"), F.col("newest"))).otherwise(
                    0
                )
            ).alias("late_us"),
        )
    )
    counts = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_incomplete", "n_repeated", "n_late")
    )
    return reading_stats.groupBy(*SERIES_KEY).agg(
        *counts, F.max("late_us").alias("max_late_us")
    )


def find_unused_ports(
    series: OrderedGroups, idle_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return the ports with no traffic in the ``idle_seconds`` up to their switch's latest poll.

    ``quiet_since`` is the time of the port's last counter change, or of its first sample if there was none.
    ``state`` is ``missing`` if the switch did not report the port in that period, and ``idle`` otherwise.
    """
    has_changed = (
        F.col("since").isNull() | (F.col("rx_rate") != 0) | (F.col("tx_rate") != 0)
    )
    port_activity = materialize(
        with_counter_deltas(series)
        .rows.groupBy(*SERIES_KEY)
        .agg(
            F.max(F.when(has_changed, F.col("ts"))).alias("quiet_since"),
            F.max("ts").alias("last_seen"),
        )
    )
    last_polls = broadcast_if_small(
        port_activity.groupBy("datapath").agg(F.max("last_seen").alias("last_poll"))
    )
    cutoff = add_seconds(F.col("last_poll"), -idle_seconds)
    state = F.when(F.col("last_seen") <= cutoff, "missing").otherwise("idle")
    return (
        port_activity.join(last_polls, "datapath")
        .where(F.col("quiet_since") <= cutoff)
        .withColumn("state", state)
    )


def counter_resets(series: OrderedGroups) -> DataFrame:
    """Return the polls at which a counter decreased.

    ``switch_wide`` flags a switch restart: at least two ports, and more than half of those polled, were reset.
    """
    is_reset = (F.col("rx_bytes") < F.col("rx_before")) | (
        F.col("tx_bytes") < F.col("tx_before")
    )
    n_reset = F.col("n_reset")
    poll_key = ("datapath", "ts")
    port_resets = (
        series.scan(
            rx_before=previous_non_null(F.col("rx_bytes")),
            tx_before=previous_non_null(F.col("tx_bytes")),
        )
        .rows.groupBy(*SERIES_KEY, "ts")
        .agg(F.bool_or(is_reset).alias("fell"))
    )
    return (
        series.spread(port_resets, poll_key)
        .groupBy(*poll_key)
        .agg(F.count("*").alias("n_ports"), F.count_if("fell").alias("n_reset"))
        .where(n_reset > 0)
        .withColumn("switch_wide", (n_reset >= 2) & (2 * n_reset > F.col("n_ports")))
    )
