from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from portpulse.llm.best_fit import best_fit_decreasing
from portpulse.llm.byte_bpe import TOKEN_ID_DTYPE
from portpulse.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from portpulse.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin fill levels produced by textbook best-fit decreasing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_bin_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted fill levels for (bin, offset, length) placements, asserting contiguous, 0-based bins and offsets."""
    fills = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expected_pieces(
    tokenizer, doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_ID_DTYPE
    )
    lengths = [len(ids) % capacity] * bool(len(ids) % capacity) + [capacity] * (
        len(ids) // capacity
    )
    return [
        (doc_id, piece, end - length, length, ids[end - length : end].tobytes())
        for piece, (length, end) in enumerate(
            zip(lengths, accumulate(lengths), strict=True)
        )
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_run_based_packing_matches_per_item_packing(case):
    capacity, lengths = case
    lengths = lengths + 6 * lengths[::3]
    placements, ranks = [], []
    for run in best_fit_decreasing(Counter(lengths), capacity):
        for i in range(run.last_rank - run.first_rank + 1):
            bin_index, slot = divmod(i, run.per_bin)
            placements.append(
                (
                    run.first_bin + bin_index,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
            ranks.append((run.length, run.first_rank + i))
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    assert get_bin_fills(placements) == reference_bin_fills(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_items():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    assert len(list(best_fit_decreasing(counts, 2048))) < 20_000
    with pytest.raises(ValueError, match="between 1 and"):
        list(best_fit_decreasing(counts, 2047))


def test_splits_packs_and_assembles_edge_case_rows(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, generate_text(i, i)) for i in range(90)),
        (None, "no id"),
        (4, "one"),
    ]
    rows += [(200 + n, " a" * n) for n in (254, 255, 256, 511)]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, rows)), 256
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS task", "7 AS number", "7 AS `offset`"), 256
    )
    packed_rows = packed_df.collect()
    expected = [
        piece for row in rows for piece in expected_pieces(tokenizer, *row, 256)
    ]
    assert Counter((*row[:4], bytes(row.ids)) for row in packed_rows) == Counter(
        expected
    )
    assert {(row.task, row.number) for row in packed_rows} == {(7, 7)}
    fills = get_bin_fills(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert fills == reference_bin_fills([piece[3] for piece in expected], 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_documents(spark, [])))
        ).count()
        == 0
    )


def test_query_packs_realistic_corpus(spark, corpus_dir, corpus, tokenizer):
    rows = packed_pieces(spark, corpus_dir).collect()
    pieces = [
        piece
        for doc in corpus.items()
        for piece in expected_pieces(tokenizer, *doc, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    fills = get_bin_fills([(row.sequence_id, row.offset, row.length) for row in rows])
    assert fills == reference_bin_fills([piece[3] for piece in pieces], 2048)
