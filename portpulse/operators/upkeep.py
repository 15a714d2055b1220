"""Maintenance of the sample and rate tables: deduplication, upserts, retention and incremental updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.operators.cleaning import filter_usable_samples
from portpulse.operators.ordered import OrderedGroups, previous_non_null
from portpulse.schemas import COUNTER_COLUMNS, RATE_COLUMNS, SERIES_KEY
from portpulse.sources.scratch import broadcast_if_small, materialize

POLL_KEY = (*SERIES_KEY, "ts")

# Switches are hashed into this many buckets, each with one time range, so the broadcast is a few megabytes at most.
_SPAN_BUCKETS = 65_536


def compact_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate by port and poll, keeping the latest arrival with a ``copies`` count and a ``conflicting`` flag."""
    has_conflict = (F.min("rx_bytes") < F.max("rx_bytes")) | (
        F.min("tx_bytes") < F.max("tx_bytes")
    )
    return (
        filter_usable_samples(samples)
        .groupBy(*POLL_KEY)
        .agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in COUNTER_COLUMNS),
            F.count("*").alias("copies"),
            has_conflict.alias("conflicting"),
        )
    )


def split_by_time_overlap(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows within their switch's ``incoming`` time range and the rest, which cannot match.

    Hash collisions between switches only add extra rows to the first DataFrame.
    """
    bucket = F.pmod(F.hash(F.col("datapath").cast("long")), _SPAN_BUCKETS)
    time_ranges = incoming.groupBy(bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    time_ranges = F.broadcast(materialize(time_ranges))
    overlaps = (bucket == F.col("bucket")) & F.col("ts").between(
        F.col("first_ts"), F.col("last_ts")
    )
    return existing.join(time_ranges, overlaps, "left_semi"), existing.join(
        time_ranges, overlaps, "left_anti"
    )


def merge_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` counters into ``existing``; both must have one complete row per port and poll.

    ``action`` is ``inserted``, ``updated``, ``confirmed`` (same on both sides) or ``kept`` (no incoming row).
    """
    old, new = F.col("old"), F.col("new")
    joined_df = existing.select(
        *POLL_KEY, F.struct(*COUNTER_COLUMNS).alias("old")
    ).join(
        incoming.select(*POLL_KEY, F.struct(*COUNTER_COLUMNS).alias("new")),
        list(POLL_KEY),
        "full",
    )
    matched_action = F.when(old == new, "confirmed").otherwise("updated")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise(matched_action)
    )
    counters = (F.coalesce(new, old)[name].alias(name) for name in COUNTER_COLUMNS)
    return joined_df.select(*POLL_KEY, *counters, action.alias("action"))


def trim_before(samples: DataFrame, cutoff: Column) -> DataFrame:
    """Return usable samples at or after ``cutoff``, plus each series' last earlier sample, flagged ``is_baseline``.

    The baseline is the only history needed to compute rates from ``cutoff`` onward.
    """
    usable_df = filter_usable_samples(samples)
    order_cols = [name for name in ("ts", "seq") if name in samples.columns]
    value_cols = [
        name for name in samples.columns if name not in (*SERIES_KEY, *order_cols)
    ]
    baselines = (
        usable_df.where(F.col("ts") < cutoff)
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("last"))
        .select(*SERIES_KEY, "last.*", F.lit(True).alias("is_baseline"))
    )
    return (
        usable_df.where(F.col("ts") >= cutoff)
        .withColumn("is_baseline", F.lit(False))
        .unionByName(baselines)
    )


def select_affected_samples(samples: DataFrame, offset: int) -> DataFrame:
    """For each series with arrivals after ``offset``, return a baseline and the samples from its earliest new one."""
    new_samples = filter_usable_samples(samples).where(F.col("seq") > offset)
    cutoffs = broadcast_if_small(
        new_samples.groupBy(*SERIES_KEY).agg(F.min("ts").alias("cutoff"))
    )
    return trim_before(samples.join(cutoffs, list(SERIES_KEY)), F.col("cutoff")).drop(
        "cutoff"
    )


def compute_rate_changes(samples: DataFrame, offset: int) -> DataFrame:
    """Compute the inserts, updates and deletes that samples after ``offset`` cause in the rate table built up to it.

    A late-arriving sample updates or deletes the rates of the next sample. Deltas are computed twice in one
    pass, over the old rows and over all rows. Only the output of ``select_affected_samples`` is shuffled.
    """
    is_old = F.col("seq") <= offset
    affected = OrderedGroups.of(
        select_affected_samples(samples, offset), SERIES_KEY, ("ts", "seq")
    )
    version_filters = {"old": is_old, "new": F.lit(True)}
    prev_counters, rate_exprs = {}, {}
    for version, in_version in version_filters.items():
        prev_counters |= {
            f"{version}_{name}": previous_non_null(F.when(in_version, F.col(name)))
            for name in COUNTER_COLUMNS
        }
        rx_delta, tx_delta = (
            F.try_subtract(name, f"{version}_{name}") for name in COUNTER_COLUMNS
        )
        is_valid = in_version & (rx_delta >= 0) & (tx_delta >= 0)
        rate_exprs |= {
            f"{version}_rx_rate": F.when(is_valid, rx_delta),
            f"{version}_tx_rate": F.when(is_valid, tx_delta),
        }
    action = (
        F.when(F.isnull("old_rx_rate"), "insert")
        .when(F.isnull("new_rx_rate"), "delete")
        .otherwise("update")
    )
    return (
        affected.scan(**prev_counters)
        .rows.withColumns(rate_exprs)
        .where("NOT (old_rx_rate <=> new_rx_rate AND old_tx_rate <=> new_tx_rate)")
        .select("seq", "ts", *SERIES_KEY, action.alias("action"), *rate_exprs)
    )


def apply_rate_changes(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``compute_rate_changes`` to ``rates``. This operation is idempotent."""
    upserts = changes.where(F.col("action") != "delete").withColumnsRenamed(
        {f"new_{name}": name for name in RATE_COLUMNS}
    )
    return rates.join(changes, "seq", "left_anti").unionByName(
        upserts.select(*rates.columns)
    )
