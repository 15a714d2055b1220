"""As-of joins, trailing windows and interval splitting without pairwise range joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import micros_since_period_start, period_index
from portpulse.operators.ordered import OrderedGroups, running_max, running_sum


def interleave(
    events: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    like: Sequence[DataFrame],
    time: str = "ts",
) -> OrderedGroups:
    """Union two tables into one timeline per key, so that a ``previous_non_null`` scan acts as an as-of join.

    ``is_row`` identifies the source table, and each side has nulls in the other's columns. On tied timestamps,
    ``events`` sort first, ordered by ``seq``. ``like`` holds the tables the two inputs were derived from.
    """
    union_df = events.withColumn("is_row", F.lit(False)).unionByName(
        rows.withColumn("is_row", F.lit(True)), allowMissingColumns=True
    )
    raw_events, raw_rows = like
    raw_df = raw_events.select(
        *keys, time, F.lit(False).alias("is_row"), "seq"
    ).unionByName(
        raw_rows.select(*keys, time, F.lit(True).alias("is_row")),
        allowMissingColumns=True,
    )
    return OrderedGroups.of(
        union_df, keys, (time, "is_row", "seq"), like=raw_df.dropna(subset=list(keys))
    )


def trailing_window(
    groups: OrderedGroups,
    seconds: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Return each row's keys, ``ts`` and ``seq``, with sums and maxima over its group's trailing ``seconds``.

    The window excludes its start and includes all rows with the same ``ts`` as the current row.

    A sliding frame would re-aggregate the window for every row, which is quadratic on dense data.
    Instead, time is bucketed into tumbling periods of the window length, so each window is a prefix (``head``)
    of one period plus a suffix (``tail``) of the previous one. A running aggregate computes the prefixes. Each
    row is then copied into the next period (``is_echo``), where a reverse running aggregate computes the suffixes.
    """
    running_aggs = {
        **dict.fromkeys(sums, running_sum),
        **dict.fromkeys(maxima, running_max),
    }
    period_keys = (*groups.keys, "period")
    ts = F.col("ts")
    is_copy = F.col("is_echo")

    bucketed_df = groups.rows.withColumns(
        {"period": period_index(ts, seconds), **sums, **maxima}
    )
    prefixes = groups.regroup(
        bucketed_df.select(*period_keys, "ts", "seq", *running_aggs),
        period_keys,
        ("ts", "seq"),
    ).scan(
        **{f"head_{name}": agg_fn(F.col(name)) for name, agg_fn in running_aggs.items()}
    )

    exploded_df = (
        prefixes.rows.withColumns(
            {
                "countdown": -micros_since_period_start(ts, seconds),
                "last_first": F.bitwise_not("seq"),
            }
        )
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn("period", F.col("period") + is_copy.cast("int"))
    )
    # Rows with tied timestamps all use the prefix of the last one, which comes first in this reverse order.
    prefix = F.when(
        ~is_copy,
        F.struct(
            "countdown",
            "seq",
            *(F.col(f"head_{name}").alias(name) for name in running_aggs),
        ),
    )
    suffixes = prefixes.regroup(
        exploded_df, period_keys, ("countdown", "is_echo", "last_first")
    ).scan(
        head=running_max(prefix),
        **{
            f"tail_{name}": agg_fn(F.when(is_copy, F.col(name)))
            for name, agg_fn in running_aggs.items()
        },
    )
    return suffixes.rows.where(~is_copy).select(
        *groups.keys,
        "ts",
        "seq",
        *(
            (F.col("head")[name] + F.zeroifnull(f"tail_{name}")).alias(name)
            for name in sums
        ),
        *(
            F.greatest(F.col("head")[name], f"tail_{name}").alias(name)
            for name in maxima
        ),
    )


def split_at_midnight(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each interval from ``start_col`` (inclusive) to ``end_col`` (exclusive) into one row per ``day``.

    Both columns are clipped to the day's bounds, and empty intervals are dropped.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    is_non_empty = F.col(start_col) < F.col(end_col)
    return (
        intervals.where(is_non_empty)
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.unix_date(F.to_date(start_col)), F.unix_date(F.to_date(end_col))
                )
            ),
        )
        .withColumn("day", F.date_from_unix_date("day"))
        .withColumns(
            {
                start_col: F.greatest(start_col, midnight),
                end_col: F.least(end_col, next_midnight),
            }
        )
        .where(is_non_empty)
    )
