from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from portpulse.llm.boosting import Boosting, FlatTrees, sigmoid
from portpulse.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from portpulse.llm.queries import is_held_out, quality_scores, read_table
from portpulse.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def predict_by_traversal(trees: FlatTrees, row: np.ndarray) -> float:
    margin = trees.bias
    for features, thresholds, leaves in zip(
        trees.features, trees.thresholds, trees.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (1 if row[features[node]] <= thresholds[node] else 2)
        margin += leaves[node - len(features)]
    return sigmoid(margin)


def test_trees_learn_feature_interaction_and_predictions_match_traversal():
    inputs = np.random.default_rng(0).normal(size=(6_000, 4))
    inputs[:, 3] = 1
    labels = ((inputs[:, 0] > 0.3) ^ (np.abs(inputs[:, 1]) < 0.8)).astype(float)
    trees = Boosting().fit(inputs[:5_000], labels[:5_000])
    probabilities = trees.probability(inputs[5_000:])
    assert np.mean((probabilities > 0.5) == labels[5_000:]) > 0.97
    assert probabilities[:50] == pytest.approx(
        [predict_by_traversal(trees, row) for row in inputs[5_000:5_050]]
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (i, generate_text(i).upper() if i % 2 else generate_text(i))
        for i in range(20, 120)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(5)), rows[0]]
    label_rows = [(i, 1 - i % 2) for i in range(20, 100)] + [
        (21, 1),
        (100, None),
        (None, 0),
        (101, 5),
        (999, 1),
    ]
    features = extract_quality_features(
        with_clashing_columns(make_documents(spark, rows))
    )
    labels = with_clashing_columns(create_local_df(spark, label_rows, LABELS_SCHEMA))
    scores = score_quality(
        features, fit_quality_model(features, labels, max_rows=60)
    ).collect()
    assert len(scores) == len(rows) and all(0 < row.score < 1 for row in scores)
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scores
        if (row.doc_id or 0) >= 20
    )
    untrained_model = fit_quality_model(features.limit(0), labels)
    assert {
        row.score for row in score_quality(features, untrained_model).collect()
    } == {0.5}
    assert score_quality(features.limit(0), untrained_model).count() == 0


def test_query_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, corpus, labels, tmp_path
):
    rows = sorted(quality_scores(spark, corpus_dir).collect())
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i in sorted(corpus)
    ]
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean(
            [row.predicted == labels[row.doc_id]["quality"] for row in held_out_rows]
        )
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == rows
