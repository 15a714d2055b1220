"""Parsing and validation of raw log rows into typed, complete samples, excluding the management port."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import (
    DAY,
    HOUR,
    format_time_of_day,
    add_seconds,
    second_of_day,
)
from portpulse.functions.parsing import clock_seconds, whole_number
from portpulse.operators.ordered import OrderedGroups, previous_non_null, running_sum
from portpulse.operators.projection import with_columns_evaluated_once
from portpulse.schemas import COUNTER_COLUMNS, LOG_FIELDS, MANAGEMENT_PORT, SERIES_KEY
from portpulse.sources.scratch import materialize

_NUMERIC_COLUMNS = (*SERIES_KEY, *COUNTER_COLUMNS)


def preview(log_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in arrival order, unmodified."""
    return log_df.orderBy("seq").limit(count)


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``columns`` (default: all). Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(is_complete(columns or df.columns))


def drop_management_port(df: DataFrame, port: int = MANAGEMENT_PORT) -> DataFrame:
    """Drop rows from the management port. Rows with a null port are kept."""
    return df.where(~F.col("port").eqNullSafe(port))


def filter_usable_samples(samples: DataFrame) -> DataFrame:
    """Keep the complete, non-management samples used to compute rates. Duplicates are not removed."""
    return drop_management_port(drop_incomplete(samples, ("ts", *_NUMERIC_COLUMNS)))


def coerce_numeric(
    log_df: DataFrame, columns: Sequence[str] = _NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as exact integers. Invalid values become null."""
    return with_columns_evaluated_once(
        log_df, {name: whole_number(F.col(name)) for name in columns}
    )


def parse_clock(log_df: DataFrame) -> DataFrame:
    """Parse the ``clock`` string into ``second_of_day``, which is null for an invalid time."""
    return with_columns_evaluated_once(
        log_df, {"second_of_day": clock_seconds(F.col("clock"))}
    )


def format_clock(samples: DataFrame) -> DataFrame:
    """Add ``clock``, which is ``ts`` in the log's ``HH:MM:SS`` format with fractional seconds truncated."""
    return samples.withColumn("clock", format_time_of_day(second_of_day(F.col("ts"))))


def validate_log(log_df: DataFrame) -> DataFrame:
    """Parse each log row and add its validation result as ``verdict``, preserving the raw fields in ``original``.

    The verdict is the first match among ``management``, ``bad_number``, ``bad_clock`` and ``ok``.
    """
    parsed_df = parse_clock(
        coerce_numeric(log_df.withColumn("original", F.struct(*LOG_FIELDS)))
    )
    verdict = (
        F.when(F.col("port") == MANAGEMENT_PORT, "management")
        .when(~is_complete(_NUMERIC_COLUMNS), "bad_number")
        .when(F.col("second_of_day").isNull(), "bad_clock")
        .otherwise("ok")
    )
    return parsed_df.withColumn("verdict", verdict)


def parse_and_materialize_log(log_df: DataFrame) -> DataFrame:
    """Materialize ``validate_log`` output without the raw text, since parsing costs more than all downstream steps."""
    return materialize(validate_log(log_df).drop("original", "clock"))


def parse_and_timestamp_lines(lines: DataFrame) -> DataFrame:
    """Parse log file lines, flag the well-formed ones with ``is_sample`` and infer ``ts``.

    A line cannot be written after its file was last modified, so ``ts`` is the latest timestamp at or
    before ``modified_at`` that matches the line's time of day.
    """
    modified_at = F.col("modified_at")
    same_day_ts = add_seconds(
        F.to_date(modified_at).cast("timestamp_ntz"), F.col("second_of_day")
    )
    return parse_clock(coerce_numeric(lines)).withColumns(
        {
            "ts": F.when(
                same_day_ts > modified_at, add_seconds(same_day_ts, -DAY)
            ).otherwise(same_day_ts),
            "is_sample": (F.col("n_fields") == len(LOG_FIELDS))
            & is_complete(("second_of_day", *_NUMERIC_COLUMNS)),
        }
    )


def unwrap_midnight_rollovers(log_df: DataFrame) -> DataFrame:
    """Assign a day index to each row of a log without dates, so that rows sort correctly across midnight.

    In arrival order, a backward jump of more than 12 hours is a midnight rollover, and a forward jump of more
    than 12 hours is a late-arriving row from the previous day. Rows without a valid ``clock`` are dropped.
    """
    seconds = F.col("second_of_day")
    valid_df = materialize(
        parse_clock(log_df).where(seconds.isNotNull()).select("seq", "second_of_day")
    )
    delta_seconds = seconds - F.col("previous_second")
    day_change = (
        F.when(delta_seconds < -12 * HOUR, 1)
        .when(delta_seconds > 12 * HOUR, -1)
        .otherwise(0)
    )
    return (
        OrderedGroups.of(valid_df, (), ("seq",))
        .scan(previous_second=previous_non_null(seconds))
        .scan(day_index=running_sum(day_change))
        .rows.select(
            "seq", "day_index", (F.col("day_index") * DAY + seconds).alias("log_second")
        )
    )
