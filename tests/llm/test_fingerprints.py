from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from portpulse.llm.fingerprints import (
    N_SIGNATURES,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import store
from tests.compare import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.test_plans import get_plan_operators

TEXTS = [generate_text(seed, 200) for seed in range(120)]


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def test_base_hashes_match_iff_terms_in_idf_band_match(spark):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    band_terms = {
        term
        for term, count in doc_freqs.items()
        if 0.2 <= math.log(len(TEXTS) / count, len(TEXTS)) <= 0.8
    }
    lexicon = build_lexicon(make_documents(spark, enumerate(TEXTS)))
    assert {row.term for row in lexicon.collect()} == band_terms

    common_term = doc_freqs.most_common(1)[0][0]
    band_term = min(band_terms - extract_terms(TEXTS[0]))
    variants = [
        " ".join(reversed(TEXTS[0].upper().split())),
        f"{TEXTS[0]} {common_term} unheardof",
        f"{TEXTS[0]} {band_term}",
    ]
    fingerprints_df = fingerprint_documents(
        make_documents(spark, enumerate(TEXTS + variants)), lexicon
    )
    assert not uses_python_workers(fingerprints_df)
    rows = sorted(fingerprints_df.collect())
    term_sets = [
        frozenset(extract_terms(text) & band_terms) for text in TEXTS + variants
    ]
    assert [row.n_terms for row in rows] == list(map(len, term_sets))
    base_hashes = [row.fingerprint.partition(":")[0] for row in rows]
    assert (
        len(set(base_hashes))
        == len(set(term_sets))
        == len(set(zip(base_hashes, term_sets, strict=True)))
        == len(TEXTS) + 1
    )
    assert {row.fingerprint.count(":") + 1 for row in rows} == {N_SIGNATURES}


def test_similarity_decreases_as_more_text_is_replaced(spark):
    lexicon = build_lexicon(make_documents(spark, enumerate(TEXTS)))
    fractions = (0, 0.03, 0.33, 1)
    rows = [
        (
            i * len(fractions) + k,
            TEXTS[i - 1][: round(fraction * len(text))]
            + text[round(fraction * len(text)) :],
        )
        for i, text in enumerate(TEXTS)
        for k, fraction in enumerate(fractions)
    ]
    fingerprints = [
        row.fingerprint
        for row in sorted(
            fingerprint_documents(make_documents(spark, rows), lexicon).collect()
        )
    ]
    pairs = [
        (i, fingerprints[i - i % len(fractions)], fingerprint)
        for i, fingerprint in enumerate(fingerprints)
    ]
    scores = create_local_df(spark, pairs, "i INT, a STRING, b STRING").select(
        "i", fingerprint_similarity(F.col("a"), F.col("b"))
    )
    identical, minor_edit, major_edit, unrelated = np.reshape(
        [score for _, score in sorted(scores.collect())], (-1, len(fractions))
    ).T
    assert (
        identical.min() == 1
        and 1 > minor_edit.mean() > major_edit.mean() > 0.1 > unrelated.mean()
    )
    assert np.mean(major_edit > unrelated) > 0.95


def test_heavily_duplicated_text_stays_similar_to_its_near_duplicates(spark):
    duplicated = generate_text(1_000, 200)
    other_texts = [generate_text(seed, 200) for seed in range(400)]
    lexicon = build_lexicon(
        make_documents(spark, enumerate(200 * [duplicated] + other_texts))
    )
    edit_length = len(duplicated) // 3
    band_term = lexicon.agg(F.min("term")).first()[0]
    # These edits are synthetic.
    texts = [
        duplicated,
        duplicated.upper(),
        f"{duplicated} {band_term}",
        duplicated[:-edit_length] + other_texts[0][:edit_length],
        other_texts[1],
    ]
    fingerprints = sorted(
        fingerprint_documents(
            make_documents(spark, enumerate(texts)), lexicon
        ).collect()
    )
    assert [row.n_terms for row in fingerprints[:3]] == [0, 0, 1]
    scores = (
        fingerprint_similarity(
            F.lit(fingerprints[0].fingerprint), F.lit(row.fingerprint)
        )
        for row in fingerprints[1:]
    )
    uppercased, minor_edit, major_edit, unrelated = (
        spark.range(1).select(*scores).first()
    )
    assert 1 == uppercased > minor_edit > major_edit > 0.1 > unrelated


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TEXTS),
        (None, TEXTS[0]),
        (0, TEXTS[0]),
        (0, TEXTS[0]),
        (None, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = fingerprint_documents(docs, build_lexicon(docs)).collect()
    fingerprint_by_text = {
        rows[row.doc_id][1]: row.fingerprint for row in result if row.doc_id
    }
    assert Counter((row.doc_id, row.fingerprint) for row in result) == Counter(
        (doc_id, fingerprint_by_text[text or ""]) for doc_id, text in rows
    )
    assert fingerprint_by_text[""] != fingerprint_by_text["x" * 30_000]
    assert (
        fingerprint_documents(docs.limit(0), build_lexicon(docs.limit(0))).count() == 0
    )


def test_unique_ids_gives_same_fingerprints_and_joins_without_extra_shuffle(spark):
    docs = store(
        make_documents(
            spark, [*enumerate(EDGE_CASE_TEXTS + TEXTS + TEXTS[:2]), (None, TEXTS[0])]
        )
    )
    lexicon = build_lexicon(docs)
    fingerprints_df = fingerprint_documents(docs, lexicon, unique_ids=True)
    # One shuffle aggregates the terms per document, and one partitions the other side of the join by doc_id.
    assert (
        get_plan_operators(
            fingerprints_df.join(docs.select("doc_id").hint("merge"), "doc_id")
        ).count("Exchange")
        == 2
    )
    assert sorted_rows(fingerprints_df) == sorted_rows(
        fingerprint_documents(docs, lexicon)
    )
