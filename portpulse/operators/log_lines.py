"""Split raw log lines into fields and assign sequence numbers in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.operators.ordered import OrderedGroups, running_sum
from portpulse.schemas import LOG_FIELDS
from portpulse.sources.scratch import broadcast_if_small, materialize

_FILE_ORDER = ("modified_at", "file_name")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the first five fields of each ``line``; empty or missing fields are null.

    The collector never quotes fields, so every comma is a delimiter and a stray quote cannot corrupt later lines.
    """
    fields = {
        name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, name in enumerate(LOG_FIELDS)
    }
    split_lines = lines.withColumn("_fields", F.split("line", ","))
    return split_lines.withColumns({"n_fields": F.size("_fields"), **fields}).drop(
        "_fields"
    )


def with_arrival_order(lines: DataFrame, start_seq: int = 0) -> DataFrame:
    """Add ``seq``, which numbers lines from ``start_seq`` by file modification time, file name and ``position``.

    Only the per-block row counts are globally ordered; the lines themselves are never sorted.
    """
    block_key = (*_FILE_ORDER, "block")
    block_counts = lines.groupBy(*block_key).agg(
        F.count("*").alias("added"), F.min("position").alias("first_position")
    )
    offset = F.col("total_rows") - F.col("added") - F.col("first_position")
    block_offsets = broadcast_if_small(
        _with_total_rows(block_counts, block_key, start_seq).select(
            *block_key, offset.alias("shift")
        )
    )
    return (
        lines.join(block_offsets, list(block_key))
        .withColumn("seq", F.col("position") + F.col("shift"))
        .drop("shift")
    )


def count_lines_per_file(lines: DataFrame, prior_row_count: int = 0) -> DataFrame:
    """Return the number of lines ``added`` by each file and the log's cumulative ``total_rows`` after that file."""
    file_counts = lines.groupBy(*_FILE_ORDER).agg(F.count("*").alias("added"))
    return _with_total_rows(file_counts, _FILE_ORDER, prior_row_count).select(
        "file_name", "added", "total_rows"
    )


def _with_total_rows(
    counts: DataFrame, order: Sequence[str], prior_row_count: int
) -> DataFrame:
    cumulative = OrderedGroups.of(materialize(counts), (), order).scan(
        so_far=running_sum(F.col("added"))
    )
    return cumulative.rows.withColumn("total_rows", F.col("so_far") + prior_row_count)
