"""Parsers for log fields. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_SHORT_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_EXPONENT_OR_NON_DIGIT_PATTERN = r"[eE].*|[^0-9]"


def whole_number(text: Column) -> Column:
    """Parse a decimal string that is an exact integer in BIGINT range, such as ``700``, ``700.0`` or `` +7e2``.

    Counters exceed 2^53, so parsing as a double loses precision, and a cast to decimal silently rounds
    fractions. The input is an integer if and only if that cast preserves all significant digits. The cast
    to double only rejects exponents so extreme that expanding them would stall the task.
    """
    significant_digits = F.btrim(
        F.regexp_replace(text, _EXPONENT_OR_NON_DIGIT_PATTERN, ""), F.lit("0")
    )
    rounded = text.try_cast("decimal(20,0)")
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("long"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(~F.abs(text.cast("double")).between(1, 1e19), None)
        .when(
            F.btrim(rounded.cast("string"), F.lit("-0")) == significant_digits,
            rounded.try_cast("long"),
        )
    )


def clock_seconds(text: Column) -> Column:
    """Parse an ``H:M:S`` string, with or without zero padding, into seconds since midnight."""
    hours = F.substring_index(text, ":", 1).cast("int")
    minutes = F.substring_index(F.substring_index(text, ":", 2), ":", -1).cast("int")
    seconds = F.substring_index(text, ":", -1).cast("int")
    return F.when(text.rlike(_CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)
