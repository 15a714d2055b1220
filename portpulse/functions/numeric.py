"""Exact byte arithmetic beyond 2^53, log-scale conversion and deterministic hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portpulse.schemas import COUNTER_COLUMNS


def to_wide_decimal(value: Column) -> Column:
    """Cast a BIGINT to DECIMAL(28,0) so that small sums and multiples cannot overflow."""
    return value.cast("decimal(28,0)")


def exact_sum(value: Column) -> Column:
    """Sum BIGINT values into DECIMAL(38,0).

    Adding wide decimals row by row is slow, so each value is split into four 16-bit limbs that are
    summed as plain BIGINTs. Those sums take 2^47 rows to overflow.
    """
    total = to_wide_decimal(F.sum(F.shiftright(value, 48)))
    for shift in (32, 16, 0):
        total = total * 2**16 + F.sum(F.shiftright(value, shift).bitwiseAND(2**16 - 1))
    return total


def sum_bytes(column: str) -> Column:
    """Sum a rate column into BIGINT, returning null on overflow instead of wrapping or raising."""
    return F.try_sum(column)


def compute_counter_rates(previous: Column, current: Column) -> Column:
    """Return the rx and tx deltas between two counter structs as a struct, or null unless both are non-negative."""
    rx_delta, tx_delta = (
        F.try_subtract(current[name], previous[name]) for name in COUNTER_COLUMNS
    )
    return F.when(
        (rx_delta >= 0) & (tx_delta >= 0),
        F.struct(rx_delta.alias("rx_rate"), tx_delta.alias("tx_rate")),
    )


def log_to_bytes(log_value: Column) -> Column:
    """Invert ``ln(1 + x)``. The result is not clipped, so a prediction may fall between -1 and 0."""
    return F.expm1(log_value)


def whole_bytes(value: Column) -> Column:
    """Round half to even and cast to BIGINT, returning null if out of range."""
    return F.when(F.abs(value) < 2.0**63, F.rint(value).cast("long"))


def hash_bucket(key: Column, num_buckets: int, seed: int) -> Column:
    """Hash the seed and key to a bucket that is reproducible across runs and engines."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )
