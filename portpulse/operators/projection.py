"""A projection that avoids re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but filters on the new columns reuse their values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces its column, so the columns
    come from a generator that yields exactly one row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values))).select(
        *dict.fromkeys([*df.columns, *columns])
    )
