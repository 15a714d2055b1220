"""Loaders for the derived tables that most queries use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators.ordered import OrderedGroups
from portpulse.operators.rates import (
    build_feature_table,
    build_sample_series,
    compute_valid_rates,
)
from portpulse.sources import tables
from portpulse.sources.csv_log import append_counter_log, read_counter_log
from portpulse.sources.scratch import new_scratch_path


def load_series(spark: SparkSession, data_dir: str) -> OrderedGroups:
    """Load the usable samples of each series, ordered by time."""
    return build_sample_series(tables.port_stats(spark, data_dir))


def load_rates(spark: SparkSession, data_dir: str) -> OrderedGroups:
    """Load the valid rates of each series, ordered by time."""
    return compute_valid_rates(load_series(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the timestamped samples."""
    return build_feature_table(load_series(spark, data_dir))


def load_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored counter log to numbered CSV files and read it back as a production job would."""
    log_dir = new_scratch_path(spark, "log")
    append_counter_log(tables.counter_log(spark, data_dir), log_dir)
    return read_counter_log(spark, log_dir)
