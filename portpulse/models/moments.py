"""Means and covariances, the sufficient statistics for scaling and least squares.

Moments are computed by aggregation and can be merged across DataFrames. Folds, days and streaming
batches are therefore each read once, however many models are fitted on their combinations.

Switch IDs are often consecutive hardware addresses: very large numbers that differ only in their last digits.
A double holding their mean would lose those digits, so each mean is stored as an offset (``excess``) from the minimum.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from portpulse.models.design import INPUTS, TARGET

_COLUMNS = (*INPUTS, TARGET)
_ARRAY_FIELDS = ("low", "high", "excess", "covariance")
# Sums of products lose too much precision when a column's standard deviation is below this fraction of its mean.
_NARROW_SPREAD_THRESHOLD = 0.03


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, min/max, means and population covariances of a set of non-null columns."""

    columns: tuple[str, ...]
    count: int
    low: np.ndarray
    high: np.ndarray
    excess: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str] = _COLUMNS) -> Moments:
        """Compute the moments of a DataFrame."""
        return _measure(df, (), columns)[()]

    @classmethod
    def per_group(
        cls, df: DataFrame, key: str, columns: Sequence[str] = _COLUMNS
    ) -> dict[Hashable, Moments]:
        """Compute moments grouped by a low-cardinality ``key``, such as a fold or a date."""
        return {
            group: moments
            for (group,), moments in _measure(df, (key,), columns).items()
        }

    @classmethod
    def from_dict(
        cls, values: Mapping[str, Any], columns: Sequence[str] = _COLUMNS
    ) -> Moments:
        """Deserialize ``to_dict`` output. Constant columns (min equals max) get exactly zero offset and covariance."""
        low, high, excess, covariance = (
            np.nan_to_num(np.array(values[name], dtype=float)) for name in _ARRAY_FIELDS
        )
        has_variance = low < high
        covariance = covariance.reshape(len(columns), -1) * np.outer(
            has_variance, has_variance
        )
        return cls(
            tuple(columns),
            values["count"],
            low,
            high,
            excess * has_variance,
            covariance,
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialize to a dict holding the count and each array as a flat list."""
        return {
            "count": self.count,
            **{name: getattr(self, name).ravel().tolist() for name in _ARRAY_FIELDS},
        }

    @property
    def mean(self) -> np.ndarray:
        """The column means, rounded to double precision."""
        return self.low + self.excess

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of the columns."""
        idx = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(idx, idx)]
        return Moments(
            tuple(columns),
            self.count,
            self.low[idx],
            self.high[idx],
            self.excess[idx],
            covariance,
        )

    def __add__(self, other: Moments) -> Moments:
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        self_weight = self.count / count
        other_weight = other.count / count
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        mean_delta = (other.low - self.low) + (other.excess - self.excess)
        excess = (self.low - low) + self.excess + other_weight * mean_delta
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        between_cov = self_weight * other_weight * np.outer(mean_delta, mean_delta)
        return Moments(self.columns, count, low, high, excess, within_cov + between_cov)


def _measure(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute moments per group. If any column has low relative variance, recompute centered on an approximate mean."""

    def aggregate_moments(origin: np.ndarray) -> dict[tuple, Moments]:
        rows = df.groupBy(*keys).agg(*_moment_sum_aggs(columns, origin)).collect()
        return {
            row[: len(keys)]: _moments_from_sums(row, columns, origin) for row in rows
        }

    first_pass = aggregate_moments(np.zeros(len(columns)))
    ill_conditioned = [
        moments
        for moments in first_pass.values()
        if np.any(
            (moments.low < moments.high)
            & (moments.deviation < _NARROW_SPREAD_THRESHOLD * np.abs(moments.mean))
        )
    ]
    return (
        aggregate_moments(max(ill_conditioned, key=lambda moments: moments.count).mean)
        if ill_conditioned
        else first_pass
    )


def _moment_sum_aggs(columns: Sequence[str], origin: np.ndarray) -> list[Column]:
    """Build the aggregates from plain sums; the equivalent ``covar_pop`` calls would be too wide for whole-stage codegen."""
    centered_exprs = [
        f"(`{name}` - {offset!r}D)"
        for name, offset in zip(columns, origin.tolist(), strict=True)
    ]
    agg_exprs = {
        "low": [f"double(min(`{name}`))" for name in columns],
        "high": [f"double(max(`{name}`))" for name in columns],
        "sums": [f"sum({expr})" for expr in centered_exprs],
        "products": [
            f"sum({min(a, b)} * {max(a, b)})"
            for a in centered_exprs
            for b in centered_exprs
        ],
    }
    return [
        F.count("*").alias("count"),
        *(
            F.expr(f"array({', '.join(sql)}) AS {name}")
            for name, sql in agg_exprs.items()
        ),
    ]


def _moments_from_sums(row: Row, columns: Sequence[str], origin: np.ndarray) -> Moments:
    low, sums, products = (
        np.array(row[name], dtype=float) for name in ("low", "sums", "products")
    )
    mean_offset = sums / row["count"]
    covariance = products / row["count"] - np.outer(mean_offset, mean_offset).ravel()
    return Moments.from_dict(
        {
            **row.asDict(),
            "excess": (origin - low) + mean_offset,
            "covariance": covariance,
        },
        columns,
    )
