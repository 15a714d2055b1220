"""Row counts per pipeline stage and ``seq`` range helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_seq_range(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``seq``, or the empty range ``(0, -1)`` if there are no rows."""
    return tuple(
        df.agg(
            F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(-1))
        ).collect()[0]
    )


def get_seq_midpoint(df: DataFrame) -> int:
    """Return the midpoint of the ``seq`` range, used to split historical rows from new ones."""
    return sum(get_seq_range(df)) // 2


def parsing_count_aggs() -> list[Column]:
    """Return row count aggregates for the parsing stages, over log rows with a ``verdict`` column."""
    verdict = F.col("verdict")
    return [
        F.count("*").alias("raw"),
        F.count_if(verdict == "management").alias("management"),
        F.count_if(verdict == "ok").alias("complete"),
    ]


def differencing_count_aggs() -> list[Column]:
    """Return row count aggregates for the stages from differencing onward, over rates with lags and ``is_test``."""
    has_lags = F.col("rx_rate_lag1").isNotNull()
    is_test = F.col("is_test")
    return [
        F.count("*").alias("cleaned"),
        F.count_if(has_lags).alias("features"),
        F.count_if(has_lags & ~is_test).alias("train"),
        F.count_if(has_lags & is_test).alias("test"),
    ]


def count_rows_by_stage(parsed_df: DataFrame, lagged_df: DataFrame) -> DataFrame:
    """Count the rows at each ``stage``, from the raw log to the train/test split.

    ``parsed_df`` holds the ``verdict`` of every log row. ``lagged_df`` is the log's rate table with
    ``is_test`` and the lag columns, which are null where no lag is available.
    """
    stage_counts = (
        parsed_df.agg(*parsing_count_aggs()),
        lagged_df.agg(*differencing_count_aggs()),
    )
    parsing_counts, differencing_counts = (
        counts.unpivot([], None, "stage", "n_rows") for counts in stage_counts
    )
    return parsing_counts.unionByName(differencing_counts)
