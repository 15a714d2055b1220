"""Minimum covariance determinant (MCD) estimation for any number of groups, using built-in Spark functions.

A group's estimate is the mean and covariance of the half of its points whose covariance has the smallest
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from the coordinate-wise
median. The diagonal is regularized with a minimum variance per coordinate (Boudt et al., 2020), so the estimate exists
even when most points share a value in some coordinate. Estimates stay in DataFrames and are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.sources.scratch import BROADCAST_ROWS, store, workspace

# A group has converged once a step lowers its log-determinant by less than this.
_TOLERANCE = 0.01
# Bins per unit of log(1 + squared distance). All points in a bin enter the half-sample with the same weight.
_N_DISTANCE_BINS = 256
_REWEIGHTING_QUANTILE = 0.975
_POINTS_PER_TASK = 250_000


def _chi_square_cdf(x: float, dof: int) -> float:
    half_dof = dof / 2
    return sum(
        math.exp(
            (half_dof + k) * math.log(x / 2) - x / 2 - math.lgamma(half_dof + k + 1)
        )
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared Mahalanobis distance enclosing ``probability`` of normal data."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(support_fraction: float, n_dims: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its most central ``support_fraction``."""
    return support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given an estimate's ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a row-major positive definite matrix by Gauss-Jordan elimination, giving ``precision`` and ``log_det``."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * n_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / n_dims).cast("int")
            j = index % n_dims
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, eliminate
    )


class _McdEstimator:
    """The MCD steps. After initialization, each takes points joined to an estimate and returns the next estimate."""

    def __init__(self, min_stddevs: Sequence[float]) -> None:
        self._spread = min_stddevs
        self._size = n_dims = len(min_stddevs)
        self._moments = {f"s{i}": f"point[{i}]" for i in range(n_dims)} | {
            f"s{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in combinations_with_replacement(range(n_dims), 2)
        }
        self._of_half = self._estimate(consistency_factor(0.5, n_dims))
        self._of_inliers = self._estimate(
            consistency_factor(_REWEIGHTING_QUANTILE, n_dims)
        )

    def _estimate(self, factor: float) -> list[Column]:
        """Build the ``centre`` and ``inverse`` columns from the first and second moment columns."""
        entries = (
            f"{factor}d * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {(i == j) * self._spread[i] ** 2}d"
            for i, j in product(range(self._size), repeat=2)
        )
        centre = F.array(*(f"s{i}" for i in range(self._size)))
        return [
            centre.alias("centre"),
            _invert_matrix(F.expr(f"array({', '.join(entries)})"), self._size).alias(
                "inverse"
            ),
        ]

    def start(self, points: DataFrame) -> DataFrame:
        """Initialize from the medians, taking the scale from the nearer quartile to resist one-sided outliers."""
        quartiles, diagonal = [], {}
        for i, min_stddev in enumerate(self._spread):
            # Exact percentiles store one count per distinct value, so round to a grid to limit cardinality.
            grid_step = min_stddev / 16
            quartiles.append(
                F.expr(
                    f"percentile(rint(point[{i}] / {grid_step}d) * {grid_step}d, array(.25, .5, .75)) AS q{i}"
                )
            )
            diagonal[i, i] = (
                f"1 / (pow(least(q{i}[1] - q{i}[0], q{i}[2] - q{i}[1]) / .6745, 2) + {min_stddev**2}d)"
            )
        entries = (
            diagonal.get(index, "0d") for index in product(range(self._size), repeat=2)
        )
        return (
            points.groupBy("group")
            .agg(F.count("*").alias("n_points"), *quartiles)
            .selectExpr(
                "group",
                "n_points",
                f"array({', '.join(f'q{i}[1]' for i in range(self._size))}) AS centre",
                f"array({', '.join(entries)}) AS precision",
                "double('infinity') AS log_det",
                "false AS settled",
            )
        )

    def concentrate(self, joined: DataFrame, n_partitions: int) -> DataFrame:
        """Re-estimate from the closest half of each group. Points are aggregated by distance bin to avoid sorting them.

        The aggregates are small, so they are coalesced to at most ``n_partitions``, regardless of the session's shuffle
        partition count.
        """
        keys = ["group", "n_points", "log_det"]
        distance_bin = F.floor(
            F.log1p(squared_mahalanobis_distance(self._size)) * _N_DISTANCE_BINS
        ).alias("shell")
        sums = (
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        )
        bins = (
            joined.groupBy(*keys, distance_bin)
            .agg(F.count("*").alias("n"), *sums)
            .coalesce(n_partitions)
        )
        n_closer = F.sum("n").over(
            Window.partitionBy("group").orderBy("shell")
        ) - F.col("n")
        n_needed = F.floor((F.col("n_points") + self._size + 1) / 2) - n_closer
        half_sample = bins.withColumn(
            "weight", F.least(n_needed / F.col("n"), F.lit(1.0))
        ).where("weight > 0")
        means = (
            F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
            for name in self._moments
        )
        estimates = (
            half_sample.groupBy(*keys)
            .agg(*means)
            .coalesce(n_partitions)
            .select(*keys, *self._of_half)
        )
        return estimates.selectExpr(
            "group",
            "n_points",
            "centre",
            "inverse.*",
            f"log_det - inverse.log_det < {_TOLERANCE} AS settled",
        )

    def reweight(self, joined: DataFrame) -> DataFrame:
        """Re-estimate from all inliers, which is as robust as the half-sample estimate and much less noisy."""
        inliers = joined.where(
            squared_mahalanobis_distance(self._size)
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        )
        means = (
            F.expr(f"avg({term}) AS {name}") for name, term in self._moments.items()
        )
        estimates = (
            inliers.groupBy("group", "n_points")
            .agg(*means)
            .select("group", "n_points", *self._of_inliers)
        )
        return estimates.select("group", "n_points", "centre", "inverse.*")


def minimum_covariance_determinant(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Return ``group``, ``n_points``, ``centre``, ``precision`` and ``log_det`` per group with at least ``min_points``.

    ``points`` must have a non-null ``group`` and a ``point`` array of finite numbers, the same length as
    ``min_stddevs``. It is scanned once per iteration, so it should be materialized. Every pass aggregates before it
    shuffles, so groups can be of any size. A group stops iterating once it converges, so its estimate is independent of
    the other groups.
    """
    estimator = _McdEstimator(min_stddevs)
    with workspace(points.sparkSession) as materialize:
        active = materialize(
            estimator.start(points).where(F.col("n_points") >= min_points)
        )
        n_groups, n_points = active.agg(F.count("*"), F.sum("n_points")).first()
        join_hint = (
            "broadcast"
            if n_groups * len(min_stddevs) ** 2 <= 4 * BROADCAST_ROWS
            else "merge"
        )
        converged = [active.where("settled")]
        while not active.isEmpty():
            joined = points.join(active.hint(join_hint), "group")
            estimates = materialize(
                estimator.concentrate(joined, math.ceil(n_points / _POINTS_PER_TASK))
            )
            converged.append(estimates.where("settled"))
            active = estimates.where("NOT settled")
        return store(
            estimator.reweight(
                points.join(
                    reduce(DataFrame.unionByName, converged).hint(join_hint), "group"
                )
            )
        )
