"""Assign row numbers to a sorted DataFrame without moving it into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import materialize


def with_row_number(df: DataFrame, col_name: str) -> DataFrame:
    """Add a zero-based row number as ``col_name``, following and preserving the current order of ``df``.

    Rows are numbered within their partitions and materialized, so that task retries cannot reassign them.
    Each partition is then offset by the row count of the preceding partitions.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        col_name: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(id_columns))
    partition_stats = sorted(
        indexed_df.groupBy("_partition").agg(F.min(col_name), F.count("*")).collect()
    )
    end_offsets = accumulate(size for _, _, size in partition_stats)
    offsets = [
        (partition, end - size - min_id)
        for (partition, min_id, size), end in zip(
            partition_stats, end_offsets, strict=True
        )
    ]
    # Safe to broadcast: one row per partition.
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_partition INT, _shift BIGINT")
    )
    return indexed_df.join(offsets_df, "_partition").select(
        *df.columns, (F.col(col_name) + F.col("_shift")).alias(col_name)
    )
