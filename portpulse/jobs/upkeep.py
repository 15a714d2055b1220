"""Maintenance jobs for the date-partitioned sample and rate tables. Only affected partitions are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    from_epoch_micros,
    period_index,
)
from portpulse.operators.accounting import get_seq_range
from portpulse.operators.cleaning import filter_usable_samples
from portpulse.operators.rates import build_sample_series, compute_valid_rates
from portpulse.operators.replies import latest_readings
from portpulse.operators.upkeep import (
    POLL_KEY,
    apply_rate_changes,
    compact_samples,
    merge_readings,
    compute_rate_changes,
    split_by_time_overlap,
    trim_before,
)
from portpulse.schemas import COUNTER_COLUMNS, RATE_COLUMNS, SERIES_KEY
from portpulse.sources.scratch import materialize
from portpulse.sources.stored import VersionedTable

_POLL_FIELDS = (*POLL_KEY, *COUNTER_COLUMNS)


def _date_partitioned_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by=period_index(F.col("ts"), DAY))


def write_partitioned_by_date(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table. ``ts`` must be non-null."""
    table = _date_partitioned_table(rows.sparkSession, path)
    table.publish(rows)
    return table.read()


def write_latest_poll_samples(samples: DataFrame, path: str) -> DataFrame:
    """Initialize the ``merge_replies`` target table with the most recently received counters per port and poll."""
    return write_partitioned_by_date(
        compact_samples(samples).select(*_POLL_FIELDS), path
    )


def merge_replies(replies: DataFrame, path: str) -> DataFrame:
    """Upsert replies into a table from ``write_latest_poll_samples``; return all rows with their merge ``action``."""
    table = _date_partitioned_table(replies.sparkSession, path)
    if table.read(partitions=()).columns != list(_POLL_FIELDS):
        raise ValueError(
            f"{path} must have exactly the columns {', '.join(_POLL_FIELDS)}."
        )
    # Materialize the replies rather than the readings, so the join can reuse the deduplication shuffle.
    incoming = latest_readings(materialize(replies))
    affected_days = table.partitions_of(incoming)
    overlapping, non_overlapping = split_by_time_overlap(
        table.read(affected_days), incoming
    )
    merged = materialize(merge_readings(overlapping, incoming))
    unchanged = non_overlapping.unionByName(
        table.read(table.partitions() - affected_days)
    ).withColumn("action", F.lit("kept"))
    table.publish(
        merged.drop("action"), replacing=affected_days, carried=non_overlapping
    )
    return merged.unionByName(unchanged)


def store_rates(samples: DataFrame, path: str) -> DataFrame:
    """Initialize the rate table maintained by ``refresh_rates``. Its version is the maximum ``seq`` processed."""
    table = _date_partitioned_table(samples.sparkSession, path)
    _, max_seq = get_seq_range(samples)
    table.publish(
        compute_valid_rates(build_sample_series(samples)).rows.select(
            "seq", "ts", *SERIES_KEY, *RATE_COLUMNS
        ),
        version=max_seq,
    )
    return table.read()


def refresh_rates(samples: DataFrame, path: str) -> DataFrame:
    """Update the rate table with the samples that arrived since its last version, and return the changes."""
    table = _date_partitioned_table(samples.sparkSession, path)
    offset = table.latest_version()
    if offset is None:
        raise FileNotFoundError(f"No rate table has been stored at {path}.")
    _, max_seq = get_seq_range(samples)
    changes = materialize(compute_rate_changes(samples, offset))
    affected_days = table.partitions_of(changes)
    table.publish(
        apply_rate_changes(table.read(affected_days), changes),
        affected_days,
        version=max(max_seq, offset),
    )
    return changes.drop("ts")


def _apply_retention(table: VersionedTable, keep_days: int) -> DataFrame:
    days = table.partitions()
    cutoff_day = max(days, default=0) - keep_days + 1
    cutoff = from_epoch_micros(F.lit(cutoff_day * DAY * MICROS_PER_SECOND))
    expired_days = {day for day in days if day < cutoff_day}
    expired_df = table.read(expired_days)
    baselines = materialize(trim_before(expired_df, cutoff).drop("is_baseline"))
    if baselines.count() < expired_df.count():
        table.publish(baselines, replacing=expired_days)
    return filter_usable_samples(table.read()).withColumn(
        "is_baseline", F.col("ts") < cutoff
    )


def expire_samples(spark: SparkSession, path: str, keep_days: int = 2) -> DataFrame:
    """Trim a sample table to its last ``keep_days`` dates plus one earlier baseline row per series.

    Retained partitions are not rewritten, and nothing is written if no rows are removed. Expired files belong to
    earlier runs, so they are left for ``unused_folders`` to list. Returns the trimmed table with ``is_baseline``.
    """
    return _apply_retention(_date_partitioned_table(spark, path), keep_days)


def write_and_expire_samples(
    samples: DataFrame, path: str, keep_days: int = 2, reclaim: bool = False
) -> DataFrame:
    """Combine ``write_partitioned_by_date`` and ``expire_samples`` so the same run can ``reclaim`` expired files."""
    table = _date_partitioned_table(samples.sparkSession, path)
    table.publish(samples)
    trimmed = _apply_retention(table, keep_days)
    if reclaim:
        table.reclaim()
    return trimmed
