"""Read and write the CSV counter log, a directory of files with one sample per line.

A *plain* log has the five fields that the collector writes. A *numbered* log prepends integer
sequence columns, ``seq`` by default, that record line order. All five fields are read as strings,
so malformed values are left to downstream validation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.schemas import LOG_FIELDS, LOG_HEADER
from portpulse.sources.filesystem import FileSystem

NUMBERED, PLAIN = ("seq",), ()

# Preserve whitespace because it affects whether a ``clock`` value is valid.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's CSV parser fails the job at 20,480 fields per line, so lines are truncated before parsing.
_MAX_FIELDS = 20_000


def _schema(seq_cols: Sequence[str]) -> str:
    return ", ".join(
        [
            *(f"{name} BIGINT" for name in seq_cols),
            *(f"{name} STRING" for name in LOG_HEADER.split(",")),
        ]
    )


def _sanitize_field(text: Column) -> Column:
    """Replace line breaks and NULs with ``?``, so the field stays invalid and large files remain splittable."""
    for character in "\r\n\0":
        text = F.replace(text, F.lit(character), F.lit("?"))
    return text


def format_log_lines(df: DataFrame, seq_cols: Sequence[str] = NUMBERED) -> DataFrame:
    """Rename columns to match the log header and sanitize strings so each row is written as one line."""
    dtypes = dict(df.dtypes)
    fields = (
        _sanitize_field(F.col(name)) if dtypes[name] == "string" else name
        for name in LOG_FIELDS
    )
    return df.select(*seq_cols, *fields).toDF(*seq_cols, *LOG_HEADER.split(","))


def append_counter_log(
    df: DataFrame, path: str, seq_cols: Sequence[str] = NUMBERED
) -> None:
    """Append ``df`` to the log as new files, leaving existing files unchanged.

    Numbered lines are committed by an atomic directory rename, so readers never see later lines before earlier ones.
    """
    writer = format_log_lines(df, seq_cols).write.options(**CSV_OPTIONS)
    if seq_cols:
        name = f"lines-{uuid.uuid4().hex}"
        writer.csv(f"{path}/_{name}")
        FileSystem(df.sparkSession, path).rename(f"{path}/_{name}", f"{path}/{name}")
    else:
        writer.mode("append").csv(path)


def _parse_log_lines(lines_df: DataFrame, seq_cols: Sequence[str]) -> DataFrame:
    """Parse CSV lines into columns, skipping blank lines and headers. Extra fields are ignored."""
    line = F.col("value")
    header = ",".join([*seq_cols, LOG_HEADER])
    fields = F.from_csv(
        F.substring_index(line, ",", _MAX_FIELDS), _schema(seq_cols), CSV_OPTIONS
    )
    parsed_df = lines_df.where((F.trim(line) != "") & (line != header)).select(
        F.inline(F.array(fields))
    )
    return parsed_df.toDF(*seq_cols, *LOG_FIELDS)


def read_counter_log(
    spark: SparkSession, path: str, seq_cols: Sequence[str] = NUMBERED
) -> DataFrame:
    """Read the log, skipping header lines."""
    return _parse_log_lines(spark.read.text(path, recursiveFileLookup=True), seq_cols)


def stream_counter_log(
    spark: SparkSession, path: str, seq_cols: Sequence[str] = NUMBERED
) -> DataFrame:
    """Read the log as a file stream, creating its directory if needed."""
    FileSystem(spark, path).make_folder(path)
    return _parse_log_lines(
        spark.readStream.text(path, recursiveFileLookup=True), seq_cols
    )
