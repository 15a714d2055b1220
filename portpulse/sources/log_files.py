"""Read raw log lines from a directory or from a table with one file per row.

All readers return ``file_name``, ``modified_at``, ``block`` and ``line``, and skip empty lines and
headers. A *block* is a range of consecutive lines in one file; block numbers increase with the file
offset. ``position``, when present, increases by 1 per line within a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.schemas import LOG_HEADER
from portpulse.sources.filesystem import FileSystem, file_stream_reader
from portpulse.sources.scratch import materialize

_LINES_PER_BLOCK = 100_000


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_name, modified_at, file_text`` rows into one row per line, including ``position``.

    Also supports streaming DataFrames.
    """
    raw_lines = F.split(F.replace("file_text", F.lit("\r"), F.lit("\n")), "\n")
    lines = F.posexplode(
        F.array_remove(F.array_remove(raw_lines, ""), LOG_HEADER)
    ).alias("position", "line")
    block = F.floor(F.col("position") / _LINES_PER_BLOCK)
    return files_df.select("file_name", "modified_at", lines).withColumn("block", block)


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a directory or a single file. Large files are split across tasks."""
    return _with_file_metadata(spark.read.text(path))


def stream_folder_lines(
    spark: SparkSession, directory: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from ``directory``, creating it if needed. Reads at most ``max_files`` files per micro-batch."""
    FileSystem(spark, directory).make_folder(directory)
    return _with_file_metadata(file_stream_reader(spark, max_files).text(directory))


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add ``position`` to lines read from a directory. The input must still be in scan order.

    The result is materialized because positions depend on the input splits of this particular scan.
    """
    return materialize(lines_df.withColumn("position", F.monotonically_increasing_id()))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.where(~F.col("value").isin("", LOG_HEADER)).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
