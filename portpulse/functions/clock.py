"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Telemetry timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert them through
the session time zone, which shifts them by an hour when daylight saving starts. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(F.expr(_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def micros_since_period_start(ts: Column, period_seconds: int) -> Column:
    """Return the offset of ``ts`` in microseconds within its fixed-length, epoch-aligned period."""
    return F.pmod(epoch_micros(ts), F.lit(period_seconds * MICROS_PER_SECOND))


def period_start(ts: Column, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return F.timestamp_add(
        "MICROSECOND", -micros_since_period_start(ts, period_seconds), ts
    )


def period_index(ts: Column, period_seconds: int) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    start_micros = epoch_micros(ts) - micros_since_period_start(ts, period_seconds)
    return F.call_function(
        "div", start_micros, F.lit(period_seconds * MICROS_PER_SECOND)
    )


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add an integer number of seconds to ``ts``."""
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def second_of_day(ts: Column) -> Column:
    """Return whole seconds since midnight."""
    return F.hour(ts) * HOUR + F.minute(ts) * MINUTE + F.second(ts)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as zero-padded ``HH:MM:SS``."""
    fields = (F.floor(seconds / HOUR), F.floor(seconds / MINUTE) % 60, seconds % 60)
    hh, mm, ss = (F.lpad(field.cast("string"), 2, "0") for field in fields)
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss)
