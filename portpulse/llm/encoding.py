"""BPE encoding and decoding of documents. Repeated chunks are deduplicated and encoded once per corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import RaggedArray, ragged_from_binary, slice_batches
from portpulse.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, load_tokenizer
from portpulse.llm.chunks import (
    compute_chunk_digests,
    content_defined_chunks,
    retokenize_chunk_boundaries,
)
from portpulse.llm.documents import prepare_texts_for_arrow
from portpulse.sources.scratch import with_join_hint, store, workspace

_Batches = Iterator[pa.RecordBatch]


def _find_shared_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the ``row`` and ``digest`` pairs of repeated chunks, with each chunk's source row as ``supplier``."""

    def hash_chunks(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text"):
            chunks, first_chunk_indices = content_defined_chunks(
                ragged_from_binary(batch["text"]), chunk_bytes
            )
            row_keys = np.repeat(batch["row"].to_numpy(), np.diff(first_chunk_indices))
            yield pa.record_batch(
                {
                    "row": row_keys,
                    "digest": pa.array(compute_chunk_digests(chunks), pa.binary()),
                }
            )

    with workspace(texts_df.sparkSession) as materialize:
        chunks_df = materialize(
            texts_df.select("row", "text").mapInArrow(
                hash_chunks, "row BIGINT, digest BINARY"
            )
        )
        counts_df = chunks_df.groupBy("digest").agg(
            F.count("*").alias("n"), F.min("row").alias("supplier")
        )
        shared_df = materialize(counts_df.where("n > 1").drop("n"))
        return store(chunks_df.join(with_join_hint(shared_df), "digest").distinct())


def _encode_shared_chunks(
    texts_df: DataFrame, shared_df: DataFrame, bpe: ByteBpe, chunk_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``ids`` of each repeated chunk, encoded in the task that reads its source row."""

    def encode_partition(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text"):
            chunks, _ = content_defined_chunks(
                ragged_from_binary(batch["text"]), chunk_bytes
            )
            requested = set(batch["wanted"].flatten().to_pylist())
            indices = {
                digest: i
                for i, digest in enumerate(compute_chunk_digests(chunks))
                if digest in requested
            }
            ids = bpe.encode(
                ragged_from_binary(
                    chunks.to_binary().take(np.fromiter(indices.values(), np.int64))
                )
            )
            yield pa.record_batch(
                [pa.array(indices.keys(), "binary"), ids.to_binary().cast("binary")],
                ["digest", "ids"],
            )

    source_chunks_df = shared_df.where("row = supplier")
    requested_df = source_chunks_df.groupBy("row").agg(
        F.collect_list("digest").alias("wanted")
    )
    source_texts_df = texts_df.join(
        with_join_hint(requested_df, like=source_chunks_df), "row"
    ).select("text", "wanted")
    return store(
        source_texts_df.mapInArrow(
            encode_partition, "digest BINARY, ids BINARY"
        ).distinct()
    )


def _compress_texts(batches: _Batches) -> _Batches:
    """Compress texts with zstd before the shuffle join, where the shuffle codec alone would leave them 50% larger."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slice_batches(batches, "text"):
        frames = pa.array(
            [
                compressor.compress(text)
                for text in ragged_from_binary(batch["text"]).rows()
            ],
            pa.binary(),
        )
        yield batch.drop_columns("text").append_column("frame", frames)


def _assemble_token_ids(
    bpe: ByteBpe,
    texts: RaggedArray,
    ids_by_digest: dict[bytes, bytes],
    chunk_bytes: int,
) -> dict[str, pa.Array]:
    """Encode chunks missing from ``ids_by_digest``, concatenate all token IDs and retokenize the chunk boundaries."""
    chunks, first_chunk_indices = content_defined_chunks(texts, chunk_bytes)
    parts = [ids_by_digest.get(digest) for digest in compute_chunk_digests(chunks)]
    is_shared = np.array([part is not None for part in parts], bool)
    unshared_ids = iter(
        bpe.encode(ragged_from_binary(chunks.to_binary().filter(~is_shared))).rows()
    )
    ids = np.frombuffer(
        b"".join(next(unshared_ids) if part is None else part for part in parts),
        TOKEN_ID_DTYPE,
    )
    return {
        "ids": retokenize_chunk_boundaries(bpe, texts, ids, chunks.offsets)
        .to_binary()
        .cast("binary"),
        "n_chunks": pa.array(np.diff(first_chunk_indices)),
        "n_shared_chunks": pa.array(
            [
                int(is_shared[start:end].sum())
                for start, end in pairwise(first_chunk_indices)
            ]
        ),
    }


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, chunk_bytes: int = 512
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``ids``, ``n_chunks`` and ``n_shared_chunks``.

    ``ids`` holds little-endian 32-bit token IDs, identical to encoding the whole text without adding special tokens.
    Texts are split into chunks of about ``chunk_bytes`` using a rolling hash. Repeated chunks are encoded once and
    joined back to their documents; unique chunks are encoded in place. Null and empty texts produce no tokens, and
    invalid UTF-8 is treated as U+FFFD. Document IDs may be null or duplicated, and other columns are ignored.
    """
    bpe = load_tokenizer(tokenizer_path)

    def encode_partition(batches: _Batches) -> _Batches:
        decompressor = zstandard.ZstdDecompressor()
        for batch in slice_batches(batches, "frame"):
            texts = pa.array(
                map(decompressor.decompress, batch["frame"].to_pylist()),
                pa.large_binary(),
            )
            ids_by_digest = dict(
                zip(
                    *(
                        field.to_pylist()
                        for field in batch["known"].flatten().flatten()
                    ),
                    strict=True,
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_assemble_token_ids(
                        bpe, ragged_from_binary(texts), ids_by_digest, chunk_bytes
                    ),
                }
            )

    # Row hash collisions are harmless: chunks are looked up by digest, so colliding rows just receive unused chunks.
    texts_df = prepare_texts_for_arrow(docs, F.xxhash64("doc_id", "text").alias("row"))
    shared_df = _find_shared_chunks(texts_df, chunk_bytes)
    encoded_df = shared_df.join(
        _encode_shared_chunks(texts_df, shared_df, bpe, chunk_bytes), "digest"
    )
    lookup_df = store(encoded_df.select("row", "digest", "ids"))
    lookup_df = (
        lookup_df.repartition("row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("known"))
    )
    joined_df = texts_df.mapInArrow(
        _compress_texts, "doc_id BIGINT, row BIGINT, frame BINARY"
    ).join(lookup_df, "row", "left")
    return joined_df.mapInArrow(
        encode_partition,
        "doc_id BIGINT, ids BINARY, n_chunks BIGINT, n_shared_chunks BIGINT",
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. Special tokens are included in the text.

    Null ``ids`` decode to an empty string, and a truncated UTF-8 character decodes to U+FFFD.
    """
    bpe = load_tokenizer(tokenizer_path)

    @F.arrow_udf("string")
    def decode(id_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"ids": ids}) for ids in id_arrays), "ids"
        ):
            yield bpe.decode(ragged_from_binary(batch["ids"], TOKEN_ID_DTYPE))

    return encoded_df.withColumn("text", decode(F.coalesce("ids", F.lit(b""))))
