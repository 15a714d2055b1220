"""Pack tokenized documents into training sequences, splitting only those longer than the sequence length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.best_fit import Placement, best_fit_decreasing
from portpulse.llm.buffers import (
    RaggedArray,
    ragged_from_binary,
    lengths_to_offsets,
    slice_batches,
)
from portpulse.llm.byte_bpe import load_tokenizer
from portpulse.llm.documents import (
    nest_document,
    prepare_texts_for_arrow,
    unnest_document,
)
from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import with_join_hint, store

DEFAULT_SEQUENCE_LENGTH = 2048


def _split_documents(
    documents: RaggedArray, capacity: int
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return each piece's document index and the piece columns. A long document's remainder is its first piece."""
    doc_lengths = np.diff(documents.offsets)
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    ids = (
        RaggedArray(documents.values, lengths_to_offsets(end - start))
        .to_binary()
        .cast("binary")
    )
    return doc_index, {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": ids,
    }


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``ids`` for each document piece.

    ``eos_token_id`` is appended to every document, so a null or empty text is one token long. A document is split only
    if it exceeds ``capacity``, in which case every piece but the first has exactly that length. Each row is treated as
    a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.encode(ragged_from_binary(batch["text"]))
            with_eos = RaggedArray(
                np.insert(ids, offsets[1:], eos_token_id),
                offsets + np.arange(len(offsets)),
            )
            doc_index, pieces = _split_documents(with_eos, capacity)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(doc_index), **pieces})

    return prepare_texts_for_arrow(docs).mapInArrow(
        tokenize_and_split,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using global best-fit decreasing bin packing.

    ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and filled without gaps. The plan is
    built from a histogram of lengths, so its size is bounded by the capacity. Each piece is placed by its rank among
    pieces of the same length. Ranking needs no shuffle of the pieces: each partition is sorted and numbered locally,
    then offset by the counts of earlier partitions. The placement of equal-length pieces therefore depends on the
    partitioning, but the lengths in each sequence do not. Other columns pass through, unless their names collide with
    the two new columns.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    position_cols = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    sorted_pieces = nest_document(
        pieces, length=F.zeroifnull(length)
    ).sortWithinPartitions(length)
    numbered = store(sorted_pieces.withColumns(position_cols))
    runs = numbered.groupBy("length", "task").agg(
        F.count("*").alias("n"), F.min("number").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col(
        "n"
    )
    runs = store(runs.withColumn("shift", n_preceding - F.col("first")))

    plan = best_fit_decreasing(
        dict(runs.groupBy("length").agg(F.sum("n")).collect()), capacity
    )
    placements = create_local_df(
        spark, plan, ", ".join(f"{name} BIGINT" for name in Placement._fields)
    )
    rank = F.col("number") + F.col("shift")
    joined = numbered.join(with_join_hint(runs), ["length", "task"]).join(
        F.broadcast(placements), "length"
    )
    return unnest_document(
        joined.withColumn("nth", rank - F.col("first_rank")).where(
            "nth BETWEEN 0 AND last_rank - first_rank"
        ),
        sequence_id=F.expr("first_bin + nth div per_bin"),
        offset=F.expr("first_offset + nth % per_bin * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )
