"""Train a quality classifier on the text statistics of labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.boosting import Boosting, FlatTrees
from portpulse.llm.documents import sample_by_hash
from portpulse.llm.text_statistics import share, compute_text_statistics

_COUNT_FEATURES = ("n_words", "n_distinct_words", "n_lines")
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return (
        features.flatten()
        .to_numpy()
        .reshape(-1, len(_COUNT_FEATURES) + len(_RATIO_FEATURES))
    )


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` per row, computed from its full text only (all 0 for null or empty text)."""
    features = F.array(
        *(F.col(name).cast("double") for name in _COUNT_FEATURES),
        *(share(*ratio) for ratio in _RATIO_FEATURES),
    )
    return compute_text_statistics(docs, "doc_id").select(
        "doc_id", features.alias("features")
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    boosting: Boosting = Boosting(),
    max_rows: int = 200_000,
) -> FlatTrees:
    """Fit boosted trees to ``labels`` (``doc_id``, ``quality``), on a sample of at most ``max_rows`` labelled rows.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with multiple labels uses
    the lowest. If there are no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample = sample_by_hash(
        features.join(valid_labels, "doc_id"), ["doc_id", "features"], max_rows
    ).toArrow()
    return boosting.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["quality"].to_numpy().astype(float),
    )


def score_quality(features: DataFrame, model: FlatTrees) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of good quality, for every row regardless of id."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(column)))

    return features.select("doc_id", score("features").alias("score"))
