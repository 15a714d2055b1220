from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from portpulse.llm import near_duplicates
from portpulse.llm.buffers import RaggedArray, lengths_to_offsets
from portpulse.llm.hyperminhash import (
    compute_band_keys,
    estimate_jaccard,
    expected_collisions,
    build_sketches,
)
from portpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from portpulse.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force_pairs(texts: dict[int, str | None]) -> list[tuple[int, int, int, bool]]:
    """Compute the expected rows from the exact Jaccard similarity of every pair of unhashed shingle sets."""
    shingles = {}
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if (n_shared := len(shingles_a & shingles_b)) and 4 * n_shared >= 3 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in sorted(texts)
    ]


def perturb_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_sketch_pairs(
    n_pairs: int, n_shared: int, n_exclusive: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(n_exclusive).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    sides = hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:]
    return [
        build_sketches(
            RaggedArray(
                np.sort(side).ravel(),
                lengths_to_offsets([n_shared + n_exclusive] * n_pairs),
            )
        )
        for side in sides
    ]


@pytest.mark.parametrize("own", [1, 10, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_estimate(own):
    a, b = make_sketch_pairs(2_000, 6 * own, own)
    assert (compute_band_keys(a, 5) == compute_band_keys(b, 5)).any(axis=1).all()
    estimates = estimate_jaccard(a, b, *np.full((2, 2_000), 7 * own))
    assert estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.min() > 0.6


def test_random_collisions_match_expected_rate_and_are_corrected():
    a, b = make_sketch_pairs(3_000, 0, 1_000)
    sizes = np.full((2, 3_000), 1_000)
    assert ((a == b) & (a != 0)).sum() == pytest.approx(
        expected_collisions(*sizes).sum(), rel=0.25
    )
    assert abs(estimate_jaccard(a, b, *sizes).mean()) < 4e-5
    assert not np.any(compute_band_keys(a, 5) == compute_band_keys(b, 5))


@pytest.mark.parametrize("tile_rows", [512, 4])
def test_components_match_brute_force(spark, tile_rows):
    rng, chain = random.Random(0), [generate_text(1)]
    while len(chain) < 40:
        chain.append(perturb_text(chain[-1], 3, rng))
    borderline = [
        perturb_text(generate_text(2 + i % 3), rng.randint(2, 3), rng)
        for i in range(150)
    ]
    short_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        "É b",
        "é b",
        "é B",
        "é b c",
        "one",
    ]
    texts = [
        *chain,
        *borderline,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[chain[7].upper()] * 5,
        *[chain[7]] * 100,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SimilarityConfig(tile_rows=tile_rows)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_pairs(
        dict(enumerate(texts))
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original_join = near_duplicates._with_both_ends
    pair_counts = []

    def spy_join(pairs, per_document):
        pair_counts.append(pairs.count())
        return original_join(pairs, per_document)

    monkeypatch.setattr(near_duplicates, "_with_both_ends", spy_join)
    groups_df = find_near_duplicate_groups(
        make_documents(
            spark, ((i, perturb_text(generate_text(1), 1, rng)) for i in range(3_000))
        )
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(pair_counts) < 10 * 3_000


def test_pairs_just_below_threshold_are_pruned_before_joining_texts(spark, monkeypatch):
    rng = random.Random(0)
    original_join = near_duplicates._with_both_ends
    text_pair_counts = []

    def spy_join(pairs, per_document):
        if "text" in per_document.columns:
            text_pair_counts.append(pairs.count())
        return original_join(pairs, per_document)

    monkeypatch.setattr(near_duplicates, "_with_both_ends", spy_join)
    texts = {i: perturb_text(generate_text(1), 3, rng) for i in range(500)}
    assert sorted(
        map(
            tuple,
            find_near_duplicate_groups(make_documents(spark, texts.items())).collect(),
        )
    ) == brute_force_pairs(texts)
    assert sum(text_pair_counts) < 10 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicate_groups(docs).collect()
    )
    expected_once = [(2, 1, False), (None, None, True), (4, 4, True), (5, 5, True)]
    assert actual == Counter(expected_once + 2 * [(1, 1, True), (3, 1, False)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and Counter(
        row.doc_id for row in deduped_df.collect()
    ) == Counter([1, None, 4, 5])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_brute_force_on_realistic_corpus(spark, corpus_dir, corpus):
    assert sorted(
        map(tuple, near_duplicate_components(spark, corpus_dir).collect())
    ) == brute_force_pairs(corpus)
