"""Window functions that stay parallel under data skew.

Spark runs each window partition in a single task. ``OrderedGroups`` therefore first measures group
sizes, reading only the keys. If no group is oversized, it uses plain Spark windows. Otherwise it
splits the oversized groups into *slices* of consecutive rows, runs the window per slice, and corrects
the results across slice boundaries using a small table with one summary row per slice.

The same count sets the number of shuffle partitions for a large table, so per-task memory does not grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from portpulse.operators.slicing import SLICE, plan_slices
from portpulse.sources.scratch import materialize

_GLOBAL_GROUP_KEY = "_whole_table"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice and then merged."""

    inside: Callable[[WindowSpec], Column]
    """Computes the partial result within one slice."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a slice into the summary other slices need, given each row's ``inside`` value and sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the slice summaries of its group."""
    merge: Callable[[Column, Column], Column]
    """Combines the ``inside`` and ``across`` values into the final result; the latter may be null."""


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_ignoring_nulls(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` among the preceding rows of the group."""
    return Scan(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summary=lambda _, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        merge=F.coalesce,
    )


def previous_values(value: Column, count: int) -> Scan:
    """Build a scan for an array of the previous ``count`` values, most recent first and padded with nulls.

    ``value`` must never be null.
    """

    def merge_lags(local_lags: Column, carried_lags: Column) -> Column:
        n_local = sum(local_lags[i].isNotNull().cast("int") for i in range(count))
        padded = F.concat(
            F.slice(local_lags, 1, n_local),
            carried_lags,
            F.array_repeat(F.lit(None), count),
        )
        return F.when(
            local_lags[count - 1].isNull() & carried_lags.isNotNull(),
            F.slice(padded, 1, count),
        ).otherwise(local_lags)

    return Scan(
        inside=lambda window: F.array(
            *(F.lag(value, i + 1).over(window) for i in range(count))
        ),
        summary=lambda local_lags, sort_key: F.array_compact(
            F.max_by(F.array_prepend(local_lags, value), sort_key)
        ),
        across=lambda summary, window: F.flatten(
            F.reverse(F.collect_list(summary).over(window.rowsBetween(-count, -1)))
        ),
        merge=merge_lags,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value``, including the current row and its ties."""
    return Scan(
        inside=F.sum(value).over,
        summary=lambda *_: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _preceding_rows_window(window)
        ),
        merge=_add_ignoring_nulls,
    )


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum of ``value``, including the current row and its ties."""
    return Scan(
        inside=F.max(value).over,
        summary=lambda *_: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _preceding_rows_window(window)
        ),
        merge=F.greatest,
    )


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the whole group."""

    def sum_over_partition(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        inside=lambda window: sum_over_partition(value, window),
        summary=lambda *_: F.sum(value),
        across=sum_over_partition,
        merge=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Chained steps share one shuffle and sort."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None
    """Predicate for the rows of skewed groups that were sliced; None if there are none."""
    tasks: int | None = None
    """Number of shuffle partitions; None uses the session default."""
    shuffled: bool = False
    """Whether ``frame`` has been repartitioned, which is deferred until the first step that may need it."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Measure group sizes and slice the oversized groups. Without keys, the whole table is one group.

        If given, ``like`` is measured instead of ``df``. It should be cheaper to read and have similarly
        distributed key and order columns of the same types, such as the input before filtering.
        """
        like = df if like is None else like
        if not keys:
            # Always 0. Spark would optimize away a literal key and warn about an unpartitioned window, whose size we check.
            df, like = (
                table.withColumn(_GLOBAL_GROUP_KEY, F.hash(*order) % 1)
                for table in (df, like)
            )
            keys = (_GLOBAL_GROUP_KEY,)
        slicing, tasks = plan_slices(like, keys, order)
        if slicing is None:
            return cls(df, tuple(keys), tuple(order), tasks=tasks)
        return cls(
            slicing.with_slice(df), tuple(keys), tuple(order), slicing.is_hot, tasks
        )

    @property
    def sliced(self) -> bool:
        """Whether any group was sliced, in which case ``frame`` has the ``SLICE`` column."""
        return self.is_hot is not None

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the internal helper columns."""
        return self.frame.drop(SLICE, _GLOBAL_GROUP_KEY)

    @property
    def parts(self) -> tuple[str, ...]:
        """The window partition columns; each partition holds consecutive rows and is small enough for one task."""
        return (*self.keys, SLICE) if self.sliced else self.keys

    @property
    def window(self) -> WindowSpec:
        """The window spec partitioned by ``parts`` and ordered by ``order``."""
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    def spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition a similarly sized ``df`` by ``keys``, using this table's partition count if one is set."""
        return df.repartition(self.tasks, *keys) if self.tasks else df

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; later scans see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns other than the key and order columns."""
        return replace(self, frame=self._in_parts().withColumns(columns), shuffled=True)

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one new column per scan."""
        window = self.window
        df = self._in_parts().withColumns(
            {name: scan.inside(window) for name, scan in scans.items()}
        )
        return replace(
            self,
            frame=self._mend_seams(df, scans) if self.sliced else df,
            shuffled=True,
        )

    def regroup(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Regroup a derived ``df`` by the same keys or a superset; no new shuffle is needed unless groups were sliced."""
        if self.sliced:
            return OrderedGroups.of(materialize(df), keys, order)
        return replace(self, frame=df, keys=tuple(keys), order=tuple(order))

    def _in_parts(self) -> DataFrame:
        return self.frame if self.shuffled else self.spread(self.frame, self.parts)

    def _mend_seams(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        summaries = (
            scan.summary(F.col(name), sort_key).alias(name)
            for name, scan in scans.items()
        )
        carried_values = F.struct(
            *(
                scan.across(F.col(name), slice_window).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_df = materialize(
            df.where(self.is_hot)
            .groupBy(*self.parts)
            .agg(*summaries)
            .select(F.struct(*self.parts).alias("_part"), carried_values.alias("_seam"))
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col("_part")[name]) for name in self.parts
        ]
        merged_columns = {
            name: scan.merge(F.col(name), F.col("_seam")[name])
            for name, scan in scans.items()
        }
        # Safe to broadcast: one row per slice, and plan_slices caps the number of slices.
        return (
            df.join(F.broadcast(carry_df), join_condition, "left")
            .withColumns(merged_columns)
            .drop("_part", "_seam")
        )
