"""Run a streaming job over stored tables, for backfills and for testing against historical data.

Rows are written unchanged to a landing directory, in arrival order, as several chunks (deliveries).
The job is restarted from its checkpoint for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.operators.accounting import get_seq_range
from portpulse.sources.scratch import new_scratch_path
from portpulse.streaming.runner import Run, await_all, stream_parquet

# Session config key for the number of chunks a replay splits each table into.
DELIVERIES_SETTING = "spark.portpulse.replayDeliveries"


@dataclass(frozen=True)
class ReplaySource:
    """A stored table and the integer expression that defines its arrival order."""

    rows: DataFrame
    arrival: Column | str = "seq"

    def deliveries(self) -> list[DataFrame]:
        """Split the rows into equal-width ranges of ``arrival``."""
        n_chunks = int(self.rows.sparkSession.conf.get(DELIVERIES_SETTING, "2"))
        arrival = F.col(self.arrival) if isinstance(self.arrival, str) else self.arrival
        min_seq, max_seq = get_seq_range(self.rows.select(arrival.alias("seq")))
        upper_bounds = [
            min_seq + (max_seq - min_seq) * (i + 1) // n_chunks for i in range(n_chunks)
        ]
        remaining_chunks = (
            self.rows.where((arrival > start) & (arrival <= end))
            for start, end in pairwise(upper_bounds)
        )
        return [self.rows.where(arrival <= upper_bounds[0]), *remaining_chunks]


def replay(
    job: Callable[..., StreamingQuery | Iterable[StreamingQuery]],
    *sources: ReplaySource,
) -> str:
    """Run ``job(*streams, output, run)`` over the sources and return ``output``, a new scratch path."""
    spark = sources[0].rows.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    landing_dirs = [f"{scratch_dir}/landing-{i}" for i in range(len(sources))]
    schemas = [source.rows.schema.toDDL() for source in sources]
    streams = [
        stream_parquet(spark, folder, schema)
        for folder, schema in zip(landing_dirs, schemas, strict=True)
    ]
    for chunks in zip(*(source.deliveries() for source in sources), strict=True):
        for folder, chunk_df in zip(landing_dirs, chunks, strict=True):
            chunk_df.write.mode("append").parquet(folder)
        await_all(
            job(
                *streams,
                f"{scratch_dir}/output",
                Run(f"{scratch_dir}/checkpoint", poll_seconds=None),
            )
        )
    return f"{scratch_dir}/output"
