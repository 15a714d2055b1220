"""Readers for the input tables, each stored as ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse import schemas


def port_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read timestamped samples of each port's cumulative byte counters."""
    return spark.read.schema(schemas.PORT_STATS_SCHEMA).parquet(
        f"{data_dir}/port_stats.parquet"
    )


def fabric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read timestamped samples from interconnected switches, with the same schema as ``port_stats``."""
    return spark.read.schema(schemas.PORT_STATS_SCHEMA).parquet(
        f"{data_dir}/fabric_stats.parquet"
    )


def port_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the port line rates advertised by switches, each effective from its timestamp."""
    return spark.read.schema(schemas.PORT_SPEEDS_SCHEMA).parquet(
        f"{data_dir}/port_speeds.parquet"
    )


def port_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read switch poll replies, each containing the counters of multiple ports."""
    return spark.read.schema(schemas.PORT_REPLIES_SCHEMA).parquet(
        f"{data_dir}/port_replies.parquet"
    )


def switch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read switch connection state changes."""
    return spark.read.schema(schemas.SWITCH_EVENTS_SCHEMA).parquet(
        f"{data_dir}/switch_events.parquet"
    )


def counter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV counter log as sequence-numbered rows of unparsed string fields."""
    return spark.read.schema(schemas.COUNTER_LOG_SCHEMA).parquet(
        f"{data_dir}/counter_log.parquet"
    )


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rotated CSV log files, one whole file per row."""
    return spark.read.schema(schemas.LOG_FILES_SCHEMA).parquet(
        f"{data_dir}/log_files.parquet"
    )
