"""Port load classification based on the bytes received in one polling interval."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses in ascending order of load, and the High and Congested thresholds in bytes per interval.
NORMAL, HIGH, CONGESTED = STATUSES = ("Normal", "High", "Congested")
HIGH_BYTES = 500_000
CONGESTED_BYTES = 50_000_000


def load_status_label(
    received_bytes: Column,
    intervals: Column | None = None,
    high: int = HIGH_BYTES,
    congested: int = CONGESTED_BYTES,
) -> Column:
    """Return the load status for ``received_bytes``. Nulls propagate, and thresholds are inclusive lower bounds.

    If ``intervals`` is given, classify ``received_bytes / intervals``. This is done by multiplying the
    thresholds, since rounding in a division could push a value across a boundary.
    """
    scale = F.lit(1) if intervals is None else intervals.cast("decimal(19,0)")
    return (
        F.when(received_bytes < scale * high, NORMAL)
        .when(received_bytes < scale * congested, HIGH)
        .when(received_bytes.isNotNull(), CONGESTED)
    )


@dataclass(frozen=True)
class Thresholds:
    """Lower bounds of the High and Congested statuses, in bytes per interval."""

    high_bytes: int = HIGH_BYTES
    congested_bytes: int = CONGESTED_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.high_bytes < self.congested_bytes < 2**63:
            raise ValueError(
                f"Thresholds must be positive, rise and fit BIGINT: {self}."
            )

    def status(self, received_bytes: Column) -> Column:
        """Return the load status for ``received_bytes`` using these thresholds."""
        return load_status_label(
            received_bytes, high=self.high_bytes, congested=self.congested_bytes
        )


DEFAULT_THRESHOLDS = Thresholds()


def is_congested(column: str = "rx_rate") -> Column:
    """Return whether ``column`` is at or above the default congestion threshold."""
    return F.col(column) >= CONGESTED_BYTES


def status_count_aggs(status: Column) -> list[Column]:
    """Return the count aggregates ``n_normal``, ``n_high`` and ``n_congested``."""
    return [F.count_if(status == name).alias(f"n_{name.lower()}") for name in STATUSES]
