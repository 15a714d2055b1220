"""Shared helpers for corpus operators. A documents DataFrame has at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_BUCKETS = 2**62
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def prepare_texts_for_arrow(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``extra_columns`` and ``text``, with the text coerced to valid, non-null UTF-8.

    Also limits the session's Arrow batches to 4 MB unless a size is already configured. Spark's default suits short
    rows; with documents, each task holds several 64 MB copies off-heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("long"),
        *extra_columns,
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )


def document_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or duplicated. Sorts by ID, nulls first."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def nest_document(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``docs`` in a ``doc`` struct to avoid name collisions with the working ``columns``."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_document(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct. Each of ``columns`` replaces the field of the same name or is appended."""
    doc = F.col("doc")
    for name in columns:
        doc = doc.withField(name, F.col(name))
    computed_df = nested_df.select(
        "doc", *(column.alias(name) for name, column in columns.items())
    )
    return computed_df.select(doc.alias("doc")).select("doc.*")


def sample_by_hash(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``keys``, so the result is independent of partitioning."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_BUCKETS))
    # Pre-filter, or every task would send its own top ``max_rows`` rows to the final sort.
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(bucket < int(fraction * _SAMPLE_HASH_BUCKETS))
        .orderBy(bucket)
        .limit(max_rows)
    )
