"""Helpers for comparing query results with DuckDB's results on the same files."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "port_stats",
    "port_replies",
    "switch_events",
    "counter_log",
    "log_files",
    "port_speeds",
    "fabric_stats",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, atol: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Only floating-point columns are compared with a tolerance."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert result.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(result.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in result.schema:
        actual_col, expected_col = result[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            raise AssertionError(
                f"{result.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
