"""Regression metrics over the ``rx_rate``, ``target`` and log-scale ``prediction`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portpulse.functions.numeric import log_to_bytes
from portpulse.models.design import TARGET

# Log-scale errors below this are floating-point noise rather than model error.
ZERO_ERROR_TOLERANCE = 1e-9


def residual() -> Column:
    """Return the per-row residual: target minus prediction."""
    return F.col(TARGET) - F.col("prediction")


def mae_bytes() -> Column:
    """Return the mean absolute error in bytes."""
    return F.avg(F.abs(F.col("rx_rate") - log_to_bytes(F.col("prediction"))))


def mae_log() -> Column:
    """Return the mean absolute error in log scale."""
    return F.avg(F.abs(residual()))


def r2_log(is_perfect_fit: Column | None = None) -> Column:
    """Return log-scale R-squared (1 - SSE/SST). A constant target gives 1 if the aggregate ``is_perfect_fit`` holds, else 0."""
    if is_perfect_fit is None:
        is_perfect_fit = F.max(F.abs(residual())) < ZERO_ERROR_TOLERANCE
    unexplained_ratio = F.try_divide(F.avg(residual() * residual()), F.var_pop(TARGET))
    return F.when(
        F.min(TARGET) == F.max(TARGET), is_perfect_fit.cast("double")
    ).otherwise(1 - unexplained_ratio)
