"""SparkSession setup for the CLI, and partition sizing helpers for any session."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

from portpulse.sources.scratch import checkpoint_root

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch; without cleanup the files would accumulate indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs rebuild their plans in every micro-batch, and call-site capture dominates the Python-side cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and the default master are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("portpulse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Fail fast if a cluster has no checkpoint directory; some jobs only need it once they hit a hot key.
    checkpoint_root(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, preferring the AQE setting if present."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return the smallest multiple of the core count that averages at most ``rows_per_task`` rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / (cores * rows_per_task))
