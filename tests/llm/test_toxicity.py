"""The toxic terms in this file are made-up words used as test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from portpulse.llm.ordinal import SparseMatrix, fit_ordinal
from portpulse.llm.toxicity import fit_severity_model, score_severity
from portpulse.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

GRADES_SCHEMA = "doc_id BIGINT, grade INT"


def make_graded_text(seed: int) -> str:
    stem = ["", "grumb", "snarf", "vexil"][seed % 4]
    suffixes = random.Random(seed).choices(
        ["", "o", "ish", "ing", "ers"], k=4 * bool(stem)
    )
    return generate_text(seed, 80) + "".join(
        f" {stem.upper()}{suffix}!" for suffix in suffixes
    )


def test_ordinal_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([3.0, -2.0, 0.0, 1.0])
    thresholds = np.array([-1, 0.5, 2.5])
    dense = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    model = fit_ordinal(
        SparseMatrix(len(dense), *dense.nonzero(), dense[dense != 0]),
        grades,
        4,
        np.full(4, 10.0),
    )
    np.testing.assert_allclose(model.weights, weights, atol=0.12)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.08)


def test_predicts_grades_for_held_out_documents(spark):
    docs = make_documents(
        spark, ((seed, make_graded_text(seed)) for seed in range(800))
    )
    grades = create_local_df(
        spark, [(seed, seed % 4) for seed in range(600)], GRADES_SCHEMA
    )
    model = fit_severity_model(docs, grades, 4, max_rows=500, max_terms=200)
    assert len(model.vocabulary) == 200 and np.all(
        np.diff(model.regression.thresholds) > 0
    )
    held_out = score_severity(docs, model).where("doc_id >= 600").collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in held_out]) > 0.95
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in held_out]) < 0.2
    )
    assert all(row.toxic == (row.toxic_probability > 0.5) for row in held_out)


def test_handles_edge_case_rows_and_grades(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((seed, make_graded_text(seed)) for seed in [23, *range(20, 220)]),
        (None, "x"),
    ]
    grades = [(i, 0) for i in range(9)] + [(i, i % 4) for i in range(20, 220)]
    grades += [(23, 0), (9, None), (None, 1), (10, 7)]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = fit_severity_model(
        docs, with_clashing_columns(create_local_df(spark, grades, GRADES_SCHEMA)), 4
    )
    scores = score_severity(docs, model).collect()
    assert len(scores) == len(rows) and all(
        0 <= row.expected_severity <= 3 for row in scores
    )
    assert [row.grade for row in scores if row.doc_id == 23] == [3, 3]
    assert not any(row.toxic for row in scores if (row.doc_id or 0) < 10)
    assert score_severity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("grades", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_without_toxic_training_examples(spark, grades):
    docs = make_documents(spark, [(1, make_graded_text(1)), (2, None)])
    scores = score_severity(
        docs, fit_severity_model(docs, create_local_df(spark, grades, GRADES_SCHEMA), 3)
    ).collect()
    assert len({row[1:] for row in scores}) == 1 and not scores[0].toxic
