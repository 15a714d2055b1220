"""Checkpoint and trigger configuration shared by all streaming jobs.

Jobs with order-dependent state keep it in a ``VersionedTable`` and process each micro-batch with the
batch operators. A keyed state function would have to receive and sort all of a hot port's rows in a
single Python task. Each batch reads the previous state version and publishes the next one as its last
step, so it is idempotent: a retry after a restart computes the same rows and writes no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from portpulse.schemas import POLL_SECONDS
from portpulse.sources.filesystem import FileSystem, file_stream_reader


@dataclass(frozen=True)
class Run:
    """Checkpoint directory and trigger interval. With ``poll_seconds=None``, a job processes available data and stops."""

    checkpoint: str
    poll_seconds: float | None = POLL_SECONDS

    def branch(self, name: str) -> Run:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def state_path(self, name: str) -> str:
        """Return the path of the named state table."""
        return f"{self.checkpoint}/tables/{name}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, resuming from its checkpoint if one exists."""
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start()

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``process_batch``."""

        def configure_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Let AQE coalesce small cached batches into fewer tasks and files. Affects only the stream's session.
            batch_df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            process_batch(batch_df, batch_id)

        return self.start(stream.writeStream.foreachBatch(configure_and_process))


def await_all(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they land in ``folder``, creating it if needed.

    ``max_files`` may split the files of one write across batches, so use it only for order-independent jobs.
    """
    FileSystem(spark, folder).make_folder(folder)
    return file_stream_reader(spark, max_files).schema(schema).parquet(folder)
