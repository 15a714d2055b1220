"""Content-defined chunking and retokenization at chunk boundaries. Runs on executors."""

from __future__ import annotations

import numpy as np
import xxhash

from portpulse.llm.buffers import RaggedArray, gather_ranges, lengths_to_offsets
from portpulse.llm.byte_bpe import ByteBpe, find_word_ends

_WINDOW_BYTES = 32
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def content_defined_chunks(
    texts: RaggedArray, mean_bytes: int
) -> tuple[RaggedArray, np.ndarray]:
    """Split UTF-8 texts into chunks. Also return each text's first chunk index, followed by the total chunk count.

    A chunk ends where the gear hash of the last 32 bytes falls below a threshold, unless that position is inside a
    character or too close to the previous candidate. A passage is therefore chunked the same way wherever it appears.
    """
    data, offsets = texts
    rolling_hash, window_size = _GEAR_TABLE[data], 1
    while window_size < _WINDOW_BYTES:
        rolling_hash[window_size:] += rolling_hash[:-window_size] << np.uint32(
            window_size
        )
        window_size *= 2
    cuts = np.flatnonzero(rolling_hash[:-1] < 2**32 // mean_bytes) + 1
    offset_in_text = cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1]
    cuts = cuts[(offset_in_text >= _WINDOW_BYTES) & (data[cuts] & 0xC0 != 0x80)]
    bounds = np.union1d(
        cuts[np.diff(cuts, prepend=-mean_bytes) >= min(mean_bytes // 4, _WINDOW_BYTES)],
        offsets,
    )
    return RaggedArray(data, bounds), np.searchsorted(bounds, offsets)


def compute_chunk_digests(chunks: RaggedArray) -> list[bytes]:
    """Compute a 128-bit content hash of each chunk."""
    return [xxhash.xxh3_128_digest(chunk) for chunk in chunks.rows()]


def retokenize_chunk_boundaries(
    bpe: ByteBpe, texts: RaggedArray, ids: np.ndarray, boundaries: np.ndarray
) -> RaggedArray:
    """Return each text's exact token IDs, given its chunks' concatenated ``ids`` and byte-offset ``boundaries``.

    A window of whole words around each boundary is re-encoded. The result is accepted if its first and last tokens
    match the ones they replace, which means no merge crosses the window's edges. Otherwise the window is doubled, up
    to the whole text.
    """
    is_word_end = find_word_ends(texts)
    is_text_edge = np.zeros(len(texts.values) + 1, bool)
    is_text_edge[texts.offsets] = True
    boundaries = boundaries[~is_text_edge[boundaries]]
    radius = 2
    token_offsets = lengths_to_offsets(bpe.token_sizes[ids])
    while len(boundaries):
        anchors = token_offsets[is_word_end[token_offsets]]
        next_text = np.searchsorted(texts.offsets, boundaries)
        starts = np.maximum(
            anchors.take(np.searchsorted(anchors, boundaries) - radius, mode="clip"),
            texts.offsets[next_text - 1],
        )
        end_indices = np.searchsorted(anchors, boundaries, "right") + radius - 1
        ends = np.minimum(
            anchors.take(end_indices, mode="clip"), texts.offsets[next_text]
        )
        is_new_window = np.append(True, starts[1:] >= ends[:-1])
        starts = starts[is_new_window]
        ends = ends[np.roll(is_new_window, -1)]

        new_ids, new_offsets = bpe.encode(gather_ranges(texts.values, starts, ends))
        token_starts = np.searchsorted(token_offsets, starts)
        token_ends = np.searchsorted(token_offsets, ends)
        accepted = is_text_edge[starts] | (
            new_ids[new_offsets[:-1]] == ids[token_starts]
        )
        accepted &= is_text_edge[ends] | (
            new_ids[new_offsets[1:] - 1] == ids[token_ends - 1]
        )

        parts, cursor = [], 0
        for window in np.flatnonzero(accepted):
            parts += [
                ids[cursor : token_starts[window]],
                new_ids[new_offsets[window] : new_offsets[window + 1]],
            ]
            cursor = token_ends[window]
        ids = np.concatenate([*parts, ids[cursor:]])
        token_offsets = lengths_to_offsets(bpe.token_sizes[ids])
        boundaries = boundaries[~accepted[np.cumsum(is_new_window) - 1]]
        radius = 2 * radius
    return RaggedArray(ids, np.searchsorted(token_offsets, texts.offsets))
