"""Write and read web page archives as dictionary-compressed WARC files."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm.buffers import slice_batches
from portpulse.llm.documents import sample_by_hash
from portpulse.llm.warc_files import read_warc_file, train_dictionary, write_warc_files
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.scratch import with_join_hint, store

MIN_REVISIT_BYTES = 100

_MANIFEST_SCHEMA = "file_name STRING, n_records BIGINT, n_bytes BIGINT"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLED_BYTES_PER_RECORD = 16_384
_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_ORIGINALS = 100_000
# Maps the reader's output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
}


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, a ``url`` sanitized for use in a header, the ``payload`` and its ``digest``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.nullif(
        F.regexp_replace(F.make_valid_utf8("url"), r"\p{Cntrl}", ""), F.lit("")
    )
    url = F.coalesce(F.replace(url, F.lit(" "), F.lit("%20")), F.lit("about:blank"))
    page_id = F.col("page_id").cast("long")
    return pages.select(
        page_id,
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response before that is written."""
    name_hash = F.md5(F.concat_ws(" ", page_id, url, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_original_captures(captures: DataFrame) -> DataFrame:
    """Return the first capture as ``original`` for each duplicated ``digest`` with a large enough payload."""
    eligible = captures.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= MIN_REVISIT_BYTES)
    )
    original = F.min(F.struct("page_id", "url")).alias("original")
    first_captures = eligible.groupBy("digest").agg(F.count("*").alias("n"), original)
    return with_join_hint(
        store(first_captures.where("n > 1").drop("n")), _MAX_BROADCAST_ORIGINALS
    )


def _build_records(
    captures: DataFrame, originals: DataFrame, captured_at: datetime
) -> DataFrame:
    """Serialize each capture as a binary WARC ``record``. A revisit's block has the HTTP headers but no payload."""
    original = F.col("original")
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = original.isNotNull() & (F.struct("page_id", "url") != original)
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(
        F.format_string(http_header, F.length("payload")).cast("binary"), body
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    separator = F.lit(b"\r\n\r\n")
    return captures.join(originals, "digest", "left").select(
        F.concat(header, separator, block, separator).alias("record")
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    sample_records: int = 1_000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    max_file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as a new archive in ``folder``.

    ``folder`` is an absolute path or a URI accessible to both Spark and pyarrow. WARC files are written to ``files``
    and listed in a Parquet ``manifest``. Spark commits the manifest last, so it excludes files from failed or duplicate
    task attempts. The compression dictionary is trained on the first 16 kB of at most ``sample_records`` records.
    ``captured_at`` defaults to the current time.

    Identical payloads of at least 100 bytes are deduplicated: the first page by id and URL is written as a response
    record and the rest as revisit records. A page with a null id is never the original. Null ``html`` becomes an empty
    payload. Control characters are stripped from URLs, and a missing URL becomes ``about:blank``. Duplicate rows
    produce duplicate records, empty input produces an archive with no WARC files, and other columns are ignored.
    """
    spark = pages.sparkSession
    captures = _prepare_captures(pages)
    captured_at = captured_at or datetime.now(UTC)
    originals = _find_original_captures(captures)
    sampled = _build_records(
        sample_by_hash(captures, ["page_id", "url"], sample_records),
        originals,
        captured_at,
    )
    samples = (
        sampled.select(F.substring("record", 1, _SAMPLED_BYTES_PER_RECORD))
        .toArrow()[0]
        .to_pylist()
    )
    dictionary = train_dictionary(
        samples or [_REVISIT_PROFILE.encode()], dictionary_bytes
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in slice_batches(batches, "record")
            for record in batch["record"].to_pylist()
        )
        for manifest_entry in write_warc_files(
            records, f"{folder}/files", dictionary, level, max_file_bytes
        ):
            yield pa.RecordBatch.from_pylist([manifest_entry])

    FileSystem(spark, folder).make_folder(f"{folder}/files")
    _build_records(captures, originals, captured_at).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def _parse_warc_file(path: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(_HEADER_FIELDS, pa.string()) | {"payload": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for fields, block in read_warc_file(path):
        payload = (
            block.partition(b"\r\n\r\n")[2]
            if fields["WARC-Type"] == "response"
            else None
        )
        rows.append(
            {column: fields.get(field) for column, field in _HEADER_FIELDS.items()}
            | {"payload": payload}
        )
        buffered_bytes += len(block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder`` into a DataFrame with one row per record.

    The columns are ``record_id``, ``record_type``, ``url``, ``captured_at``, ``payload_digest``, ``refers_to``,
    ``page_id`` and ``payload``. A revisit has a null payload, and its ``refers_to`` is the id of the original response.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                yield from _parse_warc_file(f"{folder}/files/{file_name}")

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = ", ".join(
        [*(f"{column} STRING" for column in _HEADER_FIELDS), "payload BINARY"]
    )
    records = manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").cast("long"),
            "captured_at": F.to_timestamp("captured_at"),
        }
    )
