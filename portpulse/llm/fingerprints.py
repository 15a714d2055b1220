"""I-Match fingerprints, implemented with built-in Spark SQL functions.

I-Match (Chowdhury et al., 2002) hashes the sorted distinct terms of a text that appear in a lexicon of mid-frequency
terms, so it ignores word order, stop words and typos. Changing a single lexicon term changes that hash, so a
fingerprint also includes hashes over random subsets of the lexicon (Kolcz et al., 2004). A few wide subsets tolerate
small edits. Thin subsets, which halve in size at each level, tolerate large edits: for any text length, some of them
contain only one or two of its terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.binding import let
from portpulse.llm.documents import document_key, text_or_empty
from portpulse.sources.scratch import with_join_hint, store

# Each wide subset excludes a third of the lexicon.
N_WIDE_SUBSETS = 3
# Level k (1-based) samples one in 2**k terms and partitions them into its thin subsets.
THIN_LEVELS, SUBSETS_PER_LEVEL = 8, 8
N_SIGNATURES = 1 + N_WIDE_SUBSETS + THIN_LEVELS * SUBSETS_PER_LEVEL
# Minimum count and fraction of a text's terms found in the lexicon. Below either, all of its terms are hashed.
MIN_TERMS, MIN_SHARE = 5, 1 / 3

_SEPARATOR = ":"
# Each term is broadcast as a 64-bit hash.
_MAX_BROADCAST_TERMS = 1_000_000


def _extract_terms() -> Column:
    """Extract the distinct lowercase alphanumeric terms from ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def build_lexicon(
    docs: DataFrame, min_idf: float = 0.2, max_idf: float = 0.8
) -> DataFrame:
    """Return ``term``, ``n_documents`` and ``idf`` for terms within the IDF range, counted over all rows of ``docs``.

    ``idf`` is the inverse document frequency, normalized to 0 for a term in every row and 1 for a term in one row.
    """
    n_docs = max(docs.count(), 2)
    counts_df = (
        docs.select(F.explode(_extract_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_documents"))
    )
    idf = F.log(n_docs / F.col("n_documents")) / math.log(n_docs)
    return store(
        counts_df.withColumn("idf", idf).where(F.col("idf").between(min_idf, max_idf))
    )


def _hash_term_codes(codes: Column, n_digits: int) -> Column:
    """Hash sorted term codes to a hex string, or return the empty string if there are none."""
    return let(
        codes,
        lambda c: F.when(
            F.size(c) > 0, F.right(F.hex(F.xxhash64(c)), F.lit(n_digits))
        ).otherwise(""),
    )


def _subset_signatures(codes: Column) -> Column:
    """Compute the wide and thin subset signatures. A term's hash code determines which subsets it belongs to."""

    def wide_signature(seed: int) -> Column:
        return _hash_term_codes(
            F.filter(codes, lambda code: F.hash(code, F.lit(seed)) % 3 != 0), 16
        )

    def thin_signatures(level: int) -> Column:
        def filter_bucket(level_codes: Column, bucket: int) -> Column:
            return F.filter(
                level_codes,
                lambda code: F.shiftrightunsigned(code, level) % SUBSETS_PER_LEVEL
                == bucket,
            )

        level_codes = F.filter(
            codes, lambda code: code.bitwiseAND(2**level - 1) == 2 ** (level - 1)
        )
        return let(
            level_codes,
            lambda c: F.array(
                *(
                    _hash_term_codes(filter_bucket(c, i), 8)
                    for i in range(SUBSETS_PER_LEVEL)
                )
            ),
        )

    return F.concat(
        F.array(*map(wide_signature, range(N_WIDE_SUBSETS))),
        *map(thin_signatures, range(1, THIN_LEVELS + 1)),
    )


def fingerprint_documents(
    docs: DataFrame, lexicon: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_terms`` (the number of terms found in ``lexicon``) and ``fingerprint`` for each row.

    A fingerprint is a colon-separated list with one signature per subset. The first signature covers the full lexicon
    and is the standard I-Match hash. A signature is empty if the text has no terms in that subset. Identical texts
    always get identical fingerprints. IDs may be null or duplicated, and other columns are ignored.

    If the lexicon covers too little of a text, the remaining terms serve as a secondary lexicon with the same subsets.
    This keeps near-duplicates similar even when there are so many that their terms count as common. A text with no
    terms, such as an empty or null one, falls back to a hash of the text and matches only exact duplicates.

    Set ``unique_ids`` only if ``doc_id`` is guaranteed to be unique. The result is then partitioned by ``doc_id``, so
    joining on that column avoids another shuffle of the fingerprints.
    """
    lookup_df = lexicon.select(
        F.xxhash64("term").alias("hash"), F.lit(True).alias("known")
    )
    lookup_df = with_join_hint(lookup_df, _MAX_BROADCAST_TERMS)
    keyed_df = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    terms_df = keyed_df.select(
        "doc_id",
        "text_hash",
        F.posexplode_outer(_extract_terms()).alias("number", "term"),
    )
    # Each input row has exactly one first term (possibly null), which is used to count duplicate rows.
    is_first = F.coalesce("number", F.lit(0)) == 0
    code = F.when(F.col("term").isNotNull(), F.hash("term")).alias("code")
    hashed_df = terms_df.select(
        "doc_id",
        "text_hash",
        is_first.alias("first"),
        F.xxhash64("term").alias("hash"),
        code,
    )
    primary, secondary = (
        F.collect_set(F.expr(f"if(known {predicate}, code, NULL)"))
        for predicate in ("IS TRUE", "IS NULL")
    )
    aggs = (
        primary.alias("primary"),
        secondary.alias("secondary"),
        F.count_if("first").cast("int").alias("rows"),
    )
    joined_df = hashed_df.join(lookup_df, "hash", "left")
    if unique_ids:
        texts_df = joined_df.groupBy("doc_id").agg(
            F.max("text_hash").alias("text_hash"), *aggs
        )
    else:
        texts_df = joined_df.groupBy("text_hash", "doc_id").agg(*aggs)
    n_terms = F.size("primary").cast("long")
    has_coverage = (n_terms >= MIN_TERMS) & (
        n_terms >= MIN_SHARE * (n_terms + F.size("secondary"))
    )
    selected_codes = F.when(has_coverage, F.col("primary")).otherwise(
        F.array_union("primary", "secondary")
    )
    texts_df = texts_df.withColumn("codes", F.sort_array(selected_codes))
    codes = F.col("codes")
    full_signature = F.when(F.size(codes) > 0, _hash_term_codes(codes, 16)).otherwise(
        F.hex("text_hash")
    )
    fingerprint = F.lower(
        F.concat_ws(_SEPARATOR, full_signature, _subset_signatures(codes))
    )
    fingerprints_df = texts_df.select(
        "doc_id", n_terms.alias("n_terms"), fingerprint.alias("fingerprint"), "rows"
    )
    return fingerprints_df.withColumn(
        "rows", F.explode(F.array_repeat(F.lit(True), F.col("rows")))
    ).drop("rows")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets that are empty in both fingerprints."""

    def signatures_match(x: Column, y: Column) -> Column:
        return F.when((x != "") | (y != ""), x == y)

    matches = F.array_compact(
        F.zip_with(F.split(a, _SEPARATOR), F.split(b, _SEPARATOR), signatures_match)
    )
    return let(
        matches,
        lambda matches: F.size(F.array_remove(matches, False)) / F.size(matches),
    )
