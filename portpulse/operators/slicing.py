"""Detect skewed groups that are too large for one task and split them into slices of consecutive rows.

Split points are sampled, as in Spark's range partitioning. They only affect where rows are
processed, never the result. They are embedded in the plan as literals, so a retried task assigns
every row to the same slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from portpulse.session import get_shuffle_partitions, partition_count_for_rows

# Name of the slice index column (ascending within a group), and its value for groups that are not split.
SLICE, UNSLICED = "_slice", -1

# Session config: groups with at most this many rows are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.portpulse.minHotGroupRows"
_MIN_HOT_ROWS = 5_000
# Session config: a table estimated at fewer bytes than this fits in one task, so skew detection is skipped.
MIN_MEASURED_BYTES_SETTING = "spark.portpulse.minMeasuredBytes"
_MIN_MEASURED_BYTES = 8 << 20

_ROWS_PER_TASK = 250_000
# A task buffers its rows in all chained sorts at once, so large tables get one task per this many rows.
_SORTED_ROWS_PER_TASK = 500_000
_MIN_TASKS, _MAX_TASKS = 8, 16_384
# For any input, these limits allow at most about 130,000 bucket counts and split points, and 2,000,000 sampled keys.
_SLICES_PER_TASK = 8
_DRAWS_PER_SLICE = 16

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicePlan:
    """Split points for the skewed (hot) groups."""

    is_hot: Column
    """Whether a row's group is split. Depends only on the keys, so a filter on it is pushed down to the scan."""
    point: Column
    """A row's global sort key: the hash of its group, followed by its order columns."""
    levels: Sequence[Column]
    """The split points, stored as a binary search tree with one array per level."""

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: for rows in a hot group, the number of split points at or before the row."""
        sort_key = F.col("_point")
        node_index = F.col(SLICE)
        sliced_df = rows.withColumns(
            {"_point": F.when(self.is_hot, self.point), SLICE: F.when(self.is_hot, 0)}
        )
        # One projection per level keeps the binary search in codegen, which a higher-order function would not.
        for level in self.levels:
            sliced_df = sliced_df.withColumn(
                SLICE,
                2 * node_index
                + F.when(F.get(level, node_index) <= sort_key, 1).otherwise(0),
            )
        return sliced_df.withColumn(
            SLICE, F.coalesce(node_index, F.lit(UNSLICED))
        ).drop("_point")


def plan_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[SlicePlan | None, int | None]:
    """Return a slice plan for groups that exceed the target rows per task, and a partition count for ``rows``.

    The plan is None if no group is that large. The count is None if the session's own partitions are small enough.
    """
    if _estimated_bytes(rows) < int(
        rows.sparkSession.conf.get(MIN_MEASURED_BYTES_SETTING, str(_MIN_MEASURED_BYTES))
    ):
        return None, None
    group = F.xxhash64(*keys)
    n_rows, target_rows, max_group_rows = _measure(rows, group)
    slice_plan = (
        _build_slice_plan(rows, group, order, target_rows)
        if max_group_rows > target_rows
        else None
    )
    return slice_plan, _sort_partition_count(rows.sparkSession, n_rows)


def _sort_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for sorting ``n_rows`` rows, or None if the session default is enough.

    Spark never adds shuffle partitions as a table grows, and may coalesce them down to one per core.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    if n_rows <= _SORTED_ROWS_PER_TASK * min(cores, shuffle_partitions):
        return None
    return min(
        partition_count_for_rows(spark, n_rows, _SORTED_ROWS_PER_TASK),
        max(_MAX_TASKS, shuffle_partitions),
    )


def _build_slice_plan(
    rows: DataFrame, group: Column, order: Sequence[str], target_rows: float
) -> SlicePlan | None:
    sort_key = F.struct(group.alias("_group"), *order)
    sort_keys_df = rows.select(sort_key.alias("point"))
    splits_by_group = _compute_split_points(sort_keys_df, target_rows)
    splits = [
        split
        for _, group_splits in sorted(splits_by_group.items())
        for split in group_splits
    ]
    if not splits:
        return None

    def build_level(stride: int) -> Column:
        # Spark constant-folds this into one array literal; F.lit rejects structs and would make a call per element.
        json_items = ",".join(splits[stride - 1 :: 2 * stride])
        return F.from_json(
            F.lit(f"[{json_items}]"),
            ArrayType(sort_keys_df.schema["point"].dataType),
            _JSON_OPTIONS,
        )

    levels = [
        build_level(2**height) for height in reversed(range(len(splits).bit_length()))
    ]
    return SlicePlan(group.isin(list(splits_by_group)), sort_key, levels)


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate from the input files without running a job. Unknown sizes are very large."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure(rows: DataFrame, group: Column) -> tuple[int, float, int]:
    """Return the row count, the target rows per task, and an upper bound on the largest group's size.

    Rows are counted per hash bucket, so the number of counts stays bounded regardless of key cardinality.
    """
    spark = rows.sparkSession
    max_tasks = max(_MIN_TASKS, min(get_shuffle_partitions(spark), _MAX_TASKS))
    bucket_sizes = [
        size
        for _, size in rows.groupBy(F.pmod(group, max_tasks * _SLICES_PER_TASK))
        .count()
        .collect()
    ]
    n_tasks = max(_MIN_TASKS, min(sum(bucket_sizes) // _ROWS_PER_TASK, max_tasks))
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))
    return (
        sum(bucket_sizes),
        max(sum(bucket_sizes) / n_tasks, min_rows),
        max(bucket_sizes, default=0),
    )


def _compute_split_points(
    sort_keys_df: DataFrame, target_rows: float
) -> dict[int, list[str]]:
    """Return sorted, JSON-encoded split points for each group estimated to exceed half of ``target_rows``."""
    fraction = min(1.0, _SLICES_PER_TASK * _DRAWS_PER_SLICE / target_rows)
    stride = max(1, round(fraction * target_rows / _SLICES_PER_TASK))
    splits = F.filter("drawn", lambda _, index: index % stride == stride - 1)
    return dict(
        sort_keys_df.sample(fraction=fraction, seed=0)
        .groupBy("point._group")
        .agg(F.sort_array(F.collect_list("point")).alias("drawn"))
        .where(F.size("drawn") > fraction * target_rows / 2)
        .select(
            "_group", F.transform(splits, lambda split: F.to_json(split, _JSON_OPTIONS))
        )
        .collect()
    )
