"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.documents import document_key, nest_document, unnest_document
from portpulse.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from portpulse.llm.text_statistics import share, compute_text_statistics
from portpulse.sources.scratch import with_join_hint, store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each ratio is (numerator, denominator, minimum standard deviation after the transform). Differences on the order of
# that minimum never make an outlier, however uniform a source is. The repetition ratios get a higher minimum because
# one repeated line is a large fraction of a short text.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.05),
    ("n_non_letters", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
)
_WORD_LENGTH_MIN_STDDEV = 0.05
_MIN_STDDEVS = (
    _WORD_LENGTH_MIN_STDDEV,
    *(min_stddev for _, _, min_stddev in _RATIO_FEATURES),
)
# Each estimate is about 0.5 KB.
_MAX_BROADCAST_ESTIMATES = 50_000


def _feature_vector() -> Column:
    """Build the features, using log (mean word length) and arcsine square root (ratios) to improve normality."""
    ratios = (
        F.asin(F.sqrt(share(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return F.array(F.log1p(share("word_chars", "n_words")), *ratios)


def _group_key(language_only: bool) -> Column:
    source = F.when(F.lit(not language_only), F.col("source"))
    return F.struct(
        "lang", source.alias("source"), F.lit(language_only).alias("whole_language")
    )


def _with_quality_flags(
    docs: DataFrame, tail_probability: float, min_documents: int
) -> DataFrame:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    stats = store(
        compute_text_statistics(docs, document_key().alias("key"), "lang", "source")
    ).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "point": _feature_vector(),
        }
    )
    group_keys = {"of_source": _group_key(False), "of_language": _group_key(True)}
    points = stats.where("NOT base_failed").select(
        F.explode(F.array(*group_keys.values())).alias("group"), "point"
    )
    estimates = minimum_covariance_determinant(points, _MIN_STDDEVS, min_documents)
    estimates = with_join_hint(
        estimates.select("group", "centre", "precision"), _MAX_BROADCAST_ESTIMATES
    )
    for distance_col, group_key in group_keys.items():
        joined = stats.withColumn("group", group_key).join(estimates, "group", "left")
        stats = joined.withColumn(
            distance_col, squared_mahalanobis_distance(len(_MIN_STDDEVS))
        ).drop(*estimates.columns)
    squared_distance = F.coalesce(*group_keys)
    is_inlier = F.coalesce(
        squared_distance
        <= chi_square_quantile(1 - tail_probability, len(_MIN_STDDEVS)),
        F.lit(True),
    )
    return stats.withColumns(
        {
            "kept": ~F.col("base_failed") & is_inlier,
            "distance": F.sqrt(squared_distance),
        }
    ).drop("point", *group_keys)


def evaluate_quality_rules(
    docs: DataFrame, tail_probability: float = 1e-6, min_documents: int = 30
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts), or if more than half of
    its words are in repeated windows. The remaining texts are used to fit a robust covariance estimate per language and
    source, and are rejected if their Mahalanobis ``distance`` is beyond the ``tail_probability`` cutoff for normal data.

    A source with fewer than ``min_documents`` such texts falls back to the language-level estimate. If that group is
    also too small, ``distance`` is null and only the base rules apply. A null language or source is treated as a
    regular value. Duplicate rows each count and get the same result. Ids are only passed through, and other columns are
    ignored.
    """
    return (
        _with_quality_flags(docs, tail_probability, min_documents)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_outliers(
    docs: DataFrame, tail_probability: float = 1e-6, min_documents: int = 30
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``evaluate_quality_rules``, with all their columns."""
    evaluated = _with_quality_flags(docs, tail_probability, min_documents)
    rejected = store(
        evaluated.where("NOT kept").select(
            F.struct("key", "lang", "source").alias("row")
        )
    )
    rows = nest_document(
        docs, row=F.struct(document_key().alias("key"), "lang", "source")
    )
    return unnest_document(rows.join(with_join_hint(rejected), "row", "left_anti"))
