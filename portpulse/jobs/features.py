"""Jobs that build the rate, feature and status tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import format_time_of_day
from portpulse.operators.cleaning import format_clock, parse_and_materialize_log
from portpulse.operators.congestion import summarize_port_status
from portpulse.operators.rates import (
    build_feature_table,
    build_log_series,
    build_sample_series,
    compute_valid_rates,
    with_time_index,
)
from portpulse.operators.replies import flatten_port_stats
from portpulse.schemas import LAG_COLUMNS, RATE_COLUMNS, SERIES_KEY
from portpulse.sources.csv_log import append_counter_log, read_counter_log
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.stored import publish_table

# line_id is only a tiebreaker between duplicates of a redelivered reply.
_REPLY_ORDER = ("reply_id", "entry_index", "line_id")


def publish_log_features(log: DataFrame, path: str) -> DataFrame:
    """Build features from a raw log, overwrite the table at ``path`` and return it."""
    clock = format_time_of_day(F.col("second_of_day")).alias("clock")
    features = build_feature_table(build_log_series(parse_and_materialize_log(log)))
    return publish_table(
        features.select("seq", clock, *SERIES_KEY, *RATE_COLUMNS, *LAG_COLUMNS), path
    )


def publish_indexed_rates(samples: DataFrame, path: str) -> DataFrame:
    """Publish the rate table sorted by ``time_index``, both across and within files."""
    rates = compute_valid_rates(build_sample_series(samples)).rows.select(
        "seq", "ts", *SERIES_KEY, *RATE_COLUMNS
    )
    return publish_table(
        with_time_index(rates).select(
            "seq", "time_index", "ts", *SERIES_KEY, *RATE_COLUMNS
        ),
        path,
    )


def log_replies_and_summarize_status(replies: DataFrame, log_path: str) -> DataFrame:
    """Append the replies to a CSV log, then read it back and count each port's statuses.

    Every line includes its reply ID and entry index. These restore the line order on read
    and let a rerun skip replies that are already logged.
    """
    spark = replies.sparkSession
    if FileSystem(spark, log_path).names(log_path):
        replies = replies.join(
            read_counter_log(spark, log_path, _REPLY_ORDER), "reply_id", "left_anti"
        )
    lines = format_clock(flatten_port_stats(replies)).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    append_counter_log(lines, log_path, _REPLY_ORDER)
    log = read_counter_log(spark, log_path, _REPLY_ORDER)
    return summarize_port_status(
        build_log_series(parse_and_materialize_log(log), _REPLY_ORDER)
    )
