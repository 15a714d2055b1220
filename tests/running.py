"""Test helpers for overriding Spark settings, running queries concurrently and injecting failures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from portpulse.operators.slicing import MIN_HOT_ROWS_SETTING, MIN_MEASURED_BYTES_SETTING
from portpulse.plans.catalog import named_queries
from portpulse.sources.filesystem import FileSystem

QUERIES = named_queries()

# Treat even small groups as skewed so that tests exercise slice boundaries.
EAGER_SLICING_CONF = {MIN_HOT_ROWS_SETTING: "8", MIN_MEASURED_BYTES_SETTING: "0"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark config values within the block, then unset them. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the queries the selected tests need and return their futures, keyed by query name.

    Names come from the ``name`` parameter of tests that use the requesting fixture. Queries run
    concurrently because planning and waiting dominate on small tables.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = {test.callspec.params["name"] for test in tests}

    def run_query(name: str) -> pa.Table:
        return QUERIES[name].run(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in query_names
        }


@contextmanager
def stopped_before(path_part: str) -> Iterator[None]:
    """Inject a failure at the first commit of a file whose path contains ``path_part``, and expect the block to raise."""
    original_write_text = FileSystem.write_text

    def write_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if path_part in path:
            raise OSError("stopped on purpose")
        original_write_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystem, "write_text", write_or_fail)
        yield
