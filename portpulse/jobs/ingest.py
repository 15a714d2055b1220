"""Jobs that ingest logs and replies into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.functions.clock import DAY, period_index
from portpulse.operators.accounting import get_seq_range
from portpulse.operators.cleaning import (
    parse_and_timestamp_lines,
    drop_management_port,
    validate_log,
)
from portpulse.operators.log_lines import split_fields, with_arrival_order
from portpulse.operators.replies import flatten_port_stats
from portpulse.schemas import COUNTER_COLUMNS, LOG_FIELDS, SERIES_KEY
from portpulse.sources.csv_log import read_counter_log
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.log_files import read_folder_lines, with_position
from portpulse.sources.scratch import materialize, with_join_hint
from portpulse.sources.stored import AppendOnlyTable, VersionedTable, publish_table

_READING_FIELDS = (
    "ts TIMESTAMP_NTZ, datapath BIGINT, port BIGINT, rx_bytes BIGINT, tx_bytes BIGINT"
)
READINGS_SCHEMA = f"reply_id BIGINT, entry_index INT, {_READING_FIELDS}"
IMPORTED_SAMPLES_SCHEMA = f"{_READING_FIELDS}, copies BIGINT"
QUARANTINE_SCHEMA = "file_name STRING, line STRING"

_SAMPLE_KEY = ("ts", *SERIES_KEY, *COUNTER_COLUMNS)


def lines_to_sequenced_log(lines: DataFrame, start_seq: int = 0) -> DataFrame:
    """Split lines into log fields and assign ``seq`` from ``start_seq``. ``lines`` must still be in read order."""
    return split_fields(with_arrival_order(with_position(lines), start_seq)).select(
        "seq", *LOG_FIELDS
    )


def read_sequenced_log(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read a CSV log, taking ``seq`` from the file if ``numbered`` and from arrival order otherwise."""
    return (
        read_counter_log(spark, path)
        if numbered
        else lines_to_sequenced_log(read_folder_lines(spark, path))
    )


def read_active_log(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Like ``read_sequenced_log``, but ``path`` may be a single file that is being appended to.

    The last line may be incomplete, so it is deferred unless the file ends in a newline and did not grow while read.
    """
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        return read_sequenced_log(spark, path, numbered)
    size = fs.size(path)
    log = materialize(read_sequenced_log(spark, path, numbered))
    if fs.size(path) == size and (size == 0 or fs.byte_at(path, size - 1) in b"\r\n"):
        return log
    return log.where(F.col("seq") < get_seq_range(log)[1])


def publish_and_quarantine_log(
    log: DataFrame, samples_path: str, quarantine_path: str
) -> DataFrame:
    """Publish valid rows as typed samples, quarantine invalid rows unchanged, and return every row's verdict."""
    typed_columns = ("seq", "second_of_day", *SERIES_KEY, *COUNTER_COLUMNS)
    is_invalid = F.col("verdict").startswith("bad_")
    original = F.when(is_invalid, F.col("original")).alias("original")
    validated = materialize(
        validate_log(log).select(*typed_columns, "verdict", original)
    )
    publish_table(
        validated.where(F.col("verdict") == "ok").select(*typed_columns), samples_path
    )
    publish_table(
        validated.where(is_invalid).select("seq", "original.*", "verdict"),
        quarantine_path,
    )
    return validated.drop("original")


def append_new_readings(replies: DataFrame, path: str) -> DataFrame:
    """Deduplicate replies by ``reply_id``, append the readings of those not yet loaded, and return the table."""
    table = AppendOnlyTable(replies.sparkSession, path, READINGS_SCHEMA)
    new_replies = replies.dropDuplicates(["reply_id"]).join(
        table.read(), "reply_id", "left_anti"
    )
    table.append(flatten_port_stats(new_replies))
    return table.read()


def import_log_files(lines: DataFrame, path: str) -> DataFrame:
    """Import new log files into ``path/samples`` and write their invalid lines to ``path/quarantine``.

    Each import first records its files in the manifest at ``path/files``, so an interrupted import resumes
    with exactly the same files and no file is counted twice. Returns the sample table.
    """
    spark = lines.sparkSession
    manifest = AppendOnlyTable(spark, f"{path}/files", "file_name STRING")
    quarantine = AppendOnlyTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
    samples = VersionedTable(
        spark,
        f"{path}/samples",
        IMPORTED_SAMPLES_SCHEMA,
        period_index(F.col("ts"), DAY),
    )
    rejected = F.when(~F.col("is_sample"), F.struct("file_name", "line")).alias(
        "rejected"
    )

    manifest.append(
        lines.select("file_name")
        .distinct()
        .join(manifest.read(), "file_name", "left_anti")
    )
    last_committed = samples.latest_version()
    for batch_id in range(
        0 if last_committed is None else last_committed + 1, manifest.latest_batch() + 1
    ):
        batch_lines = lines.join(
            with_join_hint(manifest.read(batch_id)), "file_name", "left_semi"
        )
        parsed = materialize(
            parse_and_timestamp_lines(split_fields(batch_lines)).select(
                *_SAMPLE_KEY, "is_sample", rejected
            )
        )
        quarantine.append(
            parsed.where(~F.col("is_sample")).select("rejected.*"), batch_id
        )
        _merge_samples(
            samples, drop_management_port(parsed.where("is_sample")), batch_id
        )
    return samples.read()


def _merge_samples(table: VersionedTable, new_samples: DataFrame, version: int) -> None:
    affected_days = table.partitions_of(new_samples)
    combined = table.read(affected_days).unionByName(
        new_samples.select(*_SAMPLE_KEY, F.lit(1).alias("copies"))
    )
    table.publish(
        combined.groupBy(*_SAMPLE_KEY).agg(F.sum("copies").alias("copies")),
        affected_days,
        version,
    )
