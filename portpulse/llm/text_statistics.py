"""Per-document text statistics, computed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.binding import let
from portpulse.llm.documents import WORD_PATTERN, text_or_empty

_WINDOW_WORDS = 3


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting by hash makes duplicate n-grams adjacent."""

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(sorted_ngrams, i + 1)["hash"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
            )
        )

    def hash_ngram(start: Column) -> Column:
        digest = F.xxhash64(*(words[start + k] for k in range(_WINDOW_WORDS)))
        return F.struct(digest.alias("hash"), start.alias("start"))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), hash_ngram
    )
    n_repeated = F.size(
        F.array_distinct(let(F.sort_array(ngrams), find_repeated_positions))
    )
    return F.when(F.size(words) > _WINDOW_WORDS, n_repeated).otherwise(0)


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts over each full text, all 0 for null or empty text.

    ``n_words``, ``n_distinct_words``: tokens delimited by ASCII whitespace. ``word_chars``: code points in words.
    ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``, ``n_non_letters``: capitals and non-letters in words.
    ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    residual_chars = F.col("marks")
    tokenized = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip ASCII lowercase letters and whitespace once, so each character count scans a much shorter string.
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marks"),
    )
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(residual_chars, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(residual_chars, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(residual_chars, F.lit(r"[^\p{L}\p{M}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return tokenized.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, or 0 when both are 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
