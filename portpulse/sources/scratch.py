"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from portpulse.sources.filesystem import FileSystem

Materializer = Callable[[DataFrame], DataFrame]

# Broadcast join threshold: a few tens of megabytes for narrow rows.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Minimum time between forced GCs, as a multiple of the last GC's duration. Bounds the overhead for any heap size.
_CLEANUP_INTERVAL = 25


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local session may go without."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="portpulse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, truncating lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, so later reads can prune columns and get row counts from the footers.

    Upstream shuffle files are released as soon as the write completes.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function for an operator's intermediate results, which are deleted on exit."""
    root = new_scratch_path(spark, "work")
    try:
        yield lambda rows: store(rows, f"{root}/{uuid.uuid4().hex}")
    finally:
        FileSystem(spark, root).remove(root)


class _ContextCleanupTrigger:
    """Forces driver GC to release the plans, broadcasts and shuffle metadata of completed jobs.

    Spark cleans these up only after they are garbage collected, and the JVM tends to grow its heap rather than
    collect. ``spark.cleaner.periodicGC.interval`` has the same purpose, but cannot be set on a running session.
    """

    def __init__(self) -> None:
        self._due = time.monotonic()

    def sweep_if_due(self, spark: SparkSession) -> None:
        if (started := time.monotonic()) >= self._due:
            gc.collect()
            spark.sparkContext._jvm.System.gc()
            self._due = (ended := time.monotonic()) + _CLEANUP_INTERVAL * (
                ended - started
            )


_CLEANUP_TRIGGER = _ContextCleanupTrigger()


@contextmanager
def swept_workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Open a ``workspace`` that frees driver memory between steps, for operators that run hundreds of jobs."""
    with workspace(spark) as materializer:

        def clean_up_and_materialize(rows: DataFrame) -> DataFrame:
            _CLEANUP_TRIGGER.sweep_if_due(spark)
            return materializer(rows)

        yield clean_up_and_materialize


def with_join_hint(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, like: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, and a sort-merge join otherwise.

    This triggers a count, so ``df`` should be cheap to re-read. If it has array columns, pass ``like`` to be
    counted instead: a DataFrame with at least one row per array element.
    """
    return df.hint(
        "broadcast" if (df if like is None else like).count() <= max_rows else "merge"
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize ``rows`` and apply ``with_join_hint``."""
    return with_join_hint(materialize(rows), max_rows)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition already materialized ``rows`` if there are fewer partitions than cores.

    Spark sizes partitions by bytes, which leaves cores idle when the per-row work is CPU-intensive.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
