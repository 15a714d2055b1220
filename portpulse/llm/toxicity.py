"""Document toxicity scoring with ordinal regression on bag-of-words features."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import hash_strings, slice_batches, split_words
from portpulse.llm.documents import sample_by_hash, prepare_texts_for_arrow
from portpulse.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from portpulse.sources.scratch import workspace

_Batches = Iterator[pa.RecordBatch]
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# A term is a whole word or a word prefix, so inflected forms of an insult can share a weight.
_STEM_LENGTHS = (4, 5, 7)
# Prior standard deviation of the top-scoring term's weight. For scale, a term frequency of 1/400 is a feature of 0.05.
_PRIOR_STDDEV = 60.0


class SeverityModel(NamedTuple):
    """An ordinal regression model whose features are the hashed terms in ``vocabulary``."""

    vocabulary: np.ndarray
    regression: OrdinalModel


def _hash_terms(words: pa.Array) -> pa.Int64Array:
    """Return the word hashes followed by the stem hashes for each length, null unless the word is longer than that."""
    words, terms = words.cast(pa.large_string()), [
        pa.array(hash_strings(words).view(np.int64))
    ]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        hashes = (
            hash_strings(stems.dictionary.cast(pa.large_binary())).view(np.int64)
            ^ length
        )[stems.indices.to_numpy()]
        terms.append(pa.array(hashes, mask=pc.utf8_length(words).to_numpy() <= length))
    return pa.concat_arrays(terms)


def _build_feature_matrix(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[SparseMatrix, np.ndarray]:
    """Return a document-term matrix of square-rooted relative term frequencies, and the term hash of each column.

    ``vocabulary`` defaults to all terms in ``texts``.
    """
    words, distinct_words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    terms = _hash_terms(distinct_words)
    vocabulary = (
        terms.drop_null().unique().to_numpy() if vocabulary is None else vocabulary
    )
    columns = (
        pc.index_in(terms, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    columns = columns.reshape(1 + len(_STEM_LENGTHS), len(distinct_words)).take(
        words.values, axis=1
    )
    variant_idx, word_idx = np.nonzero(columns >= 0)
    coords, counts = np.unique(
        words.owners()[word_idx] << 32 | columns[variant_idx, word_idx],
        return_counts=True,
    )
    rows = coords >> 32
    return (
        SparseMatrix(
            len(texts),
            rows,
            coords & 0xFFFFFFFF,
            np.sqrt(counts / np.diff(words.offsets)[rows]),
        ),
        vocabulary,
    )


def _aggregate_term_stats(toxic_share: float, batches: _Batches) -> _Batches:
    """Yield the partial sums for each term's score test, for each batch slice."""
    for batch in slice_batches(batches, "text"):
        (_, rows, columns, values), terms = _build_feature_matrix(batch["text"])
        residuals = (batch["grade"].to_numpy()[rows] > 0) - toxic_share
        sums = (
            np.bincount(columns, weights, len(terms)).astype(float)
            for weights in (values * residuals, values**2)
        )
        yield pa.record_batch([terms, *sums], ["term", "products", "squares"])


def _cells(vocabulary: np.ndarray, batches: _Batches) -> _Batches:
    """Yield the nonzero feature values of the examples in coordinate (COO) format."""
    for batch in slice_batches(batches, "text"):
        (_, rows, columns, values), _ = _build_feature_matrix(batch["text"], vocabulary)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), "slot": columns, "value": values}
        )


def _select_top_terms(
    examples: DataFrame, toxic_share: float, max_terms: int
) -> list[np.ndarray]:
    """Return the terms most strongly associated with a grade above 0, and their score test statistics."""
    sums = examples.mapInArrow(
        partial(_aggregate_term_stats, toxic_share),
        "term BIGINT, products DOUBLE, squares DOUBLE",
    )
    terms = sums.groupBy("term").agg(
        F.round(F.sum("products") / F.sqrt(F.sum("squares")), 9).alias("evidence")
    )
    top_terms = (
        terms.where("evidence > 0").orderBy(F.desc("evidence"), "term").limit(max_terms)
    )
    return [column.to_numpy() for column in top_terms.toArrow().columns]


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    n_grades: int,
    max_rows: int = 20_000,
    max_terms: int = 1_000,
) -> SeverityModel:
    """Fit a model to ``grades`` (``doc_id``, ``grade``; 0 is non-toxic) on a sample of at most ``max_rows`` documents.

    Only the sample's ``max_terms`` most predictive terms get a weight, so at most ``max_rows * max_terms`` values are
    collected to the driver. More predictive terms are regularized less. Grades that are null, outside 0 to
    ``n_grades - 1`` or have no matching document are ignored. Duplicate ids resolve to the highest grade and the
    lexicographically last text. With no training examples, the model gives every text the same score.
    """
    if n_grades < 2:
        raise ValueError("There must be at least two grades.")
    valid_grades = grades.where(F.col("grade").between(0, n_grades - 1))
    labels = valid_grades.groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")
    )
    with workspace(docs.sparkSession) as materialize:
        texts = prepare_texts_for_arrow(docs)
        examples = texts.join(
            F.broadcast(sample_by_hash(labels, ["doc_id"], max_rows)), "doc_id"
        )
        examples = materialize(
            examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        )
        doc_ids, targets = (
            column.to_numpy()
            for column in examples.drop("text").toArrow().sort_by("doc_id").columns
        )
        vocabulary, term_scores = _select_top_terms(
            examples, np.count_nonzero(targets) / max(len(targets), 1), max_terms
        )
        entries = examples.mapInArrow(
            partial(_cells, vocabulary), "doc_id BIGINT, slot BIGINT, value DOUBLE"
        ).toArrow()
    entry_doc_ids, columns, values = (
        column.to_numpy() for column in entries.sort_by("doc_id").columns
    )
    features = SparseMatrix(
        len(doc_ids), np.searchsorted(doc_ids, entry_doc_ids), columns, values
    )
    prior_stddev = _PRIOR_STDDEV * term_scores / term_scores.max(initial=0)
    return SeverityModel(
        vocabulary, fit_ordinal(features, targets, n_grades, prior_stddev)
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, median ``grade``, ``toxic_probability`` and ``toxic`` for each row.

    A document is toxic if P(grade > 0) exceeds 0.5. Texts are not truncated. They are lowercased and tokenized on
    non-alphanumeric ASCII characters. Null or empty text scores the same as text with no vocabulary terms. Ids may be
    null or duplicated, and other columns are ignored.
    """

    def score_batches(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text"):
            exceedance_probs = model.regression.exceedance(
                _build_feature_matrix(batch["text"], model.vocabulary)[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_severity": exceedance_probs.sum(axis=1),
                    "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
                    "toxic_probability": exceedance_probs[:, 0],
                }
            )

    texts = prepare_texts_for_arrow(docs)
    scores = texts.mapInArrow(
        score_batches,
        "doc_id BIGINT, expected_severity DOUBLE, grade INT, toxic_probability DOUBLE",
    )
    return scores.withColumn("toxic", F.col("grade") > 0)
