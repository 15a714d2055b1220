"""Arrow batches as flat numpy buffers, so that tasks work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """Rows of different lengths; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def to_binary(self) -> pa.LargeBinaryArray:
        """The bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_from_binary(column: pa.Array, dtype: str = "u1") -> RaggedArray:
    """The bytes of a string or binary column without nulls, read as numbers of ``dtype``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """``values[start:end]`` for each of the given ranges."""
    offsets = lengths_to_offsets(ends - starts)
    return RaggedArray(
        values[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        ],
        offsets,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with a few megabytes of ``columns``, which bounds the arrays derived from them."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // _MAX_SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``key``, cut anew so that no group spans two of them."""
    rest = []
    for batch in batches:
        batch = pa.concat_batches([*rest, batch])
        last_group = int(np.searchsorted(batch[key].to_numpy(), batch[key][-1].as_py()))
        if last_group:
            yield batch.slice(0, last_group)
        rest = [batch.slice(last_group)]
    yield from rest


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[RaggedArray, pa.LargeBinaryArray]:
    """The words of each text as indices, and the distinct words. A word is a run of bytes other than ``separators``."""
    data, offsets = ragged_from_binary(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    inside = is_word_byte[data]
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    words = (
        RaggedArray(data[inside], lengths_to_offsets(lasts - starts + 1))
        .to_binary()
        .dictionary_encode()
    )
    return (
        RaggedArray(words.indices.to_numpy(), np.searchsorted(starts, offsets)),
        words.dictionary,
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or byte string, the same in every task."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of several equally shaped arrays, which depends on their order."""
    state = np.uint64(0)
    for part in parts:
        state = (state ^ part) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state
