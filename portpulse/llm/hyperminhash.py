"""Vectorized shingling and HyperMinHash sketches (Yu and Weber, 2017). Runs on executors.

The leading bits of a shingle's hash select a bucket. Each bucket stores its minimum hash as a 16-bit register: the
number of leading zeros after the bucket bits, and the ten bits that follow the first set bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portpulse.llm.buffers import (
    RaggedArray,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    split_words,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = "<u2"
PARITY_BITS = 4_096

_WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Number of hash bits a float64 represents exactly, so that NumPy's frexp can count the leading zeros.
_VALUE_BITS = 53
# Probe order for densification: a fixed pseudorandom permutation of all buckets for each bucket.
_DENSIFICATION_ORDER = np.argsort(
    combine_hashes(
        np.indices((N_BUCKETS, N_BUCKETS), np.uint64)[[0, 1, 0]] + np.uint64(1)
    ),
    axis=1,
)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    (indices, offsets), vocabulary = split_words(pc.ascii_lower(texts), _WHITE_SPACE)
    word_hashes = hash_strings(vocabulary)[indices]
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    window_hashes = combine_hashes(
        padded[k : k + len(word_hashes)] for k in range(width)
    )
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= width:
            hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            shingle_sets.append(
                combine_hashes(word_hashes[start:end, None])
                if end > start
                else word_hashes[:0]
            )
    return RaggedArray(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
    )


def build_sketches(shingle_sets: RaggedArray) -> np.ndarray:
    """Build one row of registers per shingle set. A register of 0 marks an empty bucket."""
    flat_buckets = shingle_sets.owners() * N_BUCKETS + (
        shingle_sets.values >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(flat_buckets, prepend=-1))
    value_bits = (
        shingle_sets.values[min_indices]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, exponent = np.frexp(np.maximum(value_bits, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(shingle_sets.offsets) - 1, N_BUCKETS), REGISTER_DTYPE)
    registers.ravel()[flat_buckets[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def build_parity_bitmaps(shingle_sets: RaggedArray) -> np.ndarray:
    """Build one bitmap per shingle set, stored as a row of 64-bit words, in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, and is
    close to it when that difference is small.
    """
    bit_indices = shingle_sets.owners() * PARITY_BITS + (
        shingle_sets.values % np.uint64(PARITY_BITS)
    ).astype(np.int64)
    bitmaps = np.zeros((len(shingle_sets.offsets) - 1, PARITY_BITS // 64), np.uint64)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        bit_indices >> 6,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH key per band of ``band_width`` registers in each sketch. A key's lowest byte is its band index.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the register of the first non-empty
    bucket in its probe order. Otherwise, short texts would collide just because they have the same empty buckets.
    """
    dense = registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER.T:
        source_buckets = probes[buckets]
        fill_values = registers[rows, source_buckets]
        dense[rows, buckets] = fill_values | (source_buckets + 1) << 16
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    n_bands = N_BUCKETS // band_width
    keys = combine_hashes(
        dense[:, k : n_bands * band_width : band_width] for k in range(band_width)
    )
    return (keys << np.uint64(8) | np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance for two disjoint sets of the given sizes."""
    log_survival = np.log1p(-(0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _VALUE_BITS)))
    probs_a, probs_b = (
        np.diff(np.exp(np.outer(size, log_survival)), axis=1)
        for size in (size_a, size_b)
    )
    return N_BUCKETS * (probs_a * probs_b).sum(axis=1) / 2**MANTISSA_BITS


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity per sketch pair: matching registers less chance collisions, over occupied buckets."""
    n_matches = np.count_nonzero((a == b) & (a != 0), axis=1)
    return (n_matches - expected_collisions(size_a, size_b)) / np.maximum(
        np.count_nonzero(a | b, axis=1), 1
    )
