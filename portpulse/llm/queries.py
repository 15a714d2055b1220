"""Queries that run the corpus operators with production settings on ``documents``, ``labels`` and ``pages``.

Each query takes a Spark session and the directory containing these tables. Large outputs are reported as digests so
that results can be compared across runs or implementations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm.encoding import decode_documents, encode_documents
from portpulse.llm.near_duplicates import find_near_duplicate_groups
from portpulse.llm.packing import pack_pieces, tokenize_into_pieces
from portpulse.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from portpulse.llm.quality_rules import evaluate_quality_rules
from portpulse.llm.secret_ledger import SecretLedger
from portpulse.llm.secret_rules import BASE_RULES
from portpulse.llm.warc import read_archive, write_archive
from portpulse.sources.scratch import new_scratch_path, store

MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``name.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and summarize the payload each record contains or references."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), archive_dir)
    payload = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    records = read_archive(spark, archive_dir).withColumn("payload", payload)
    records = store(
        records.select("page_id", "record_id", "record_type", "refers_to", "payload")
    )
    responses = records.where("record_type = 'response'")
    responses = responses.selectExpr(
        "record_id AS refers_to", "struct(page_id, payload) AS response"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").join(
        responses, "refers_to", "left"
    )
    return revisits.unionByName(
        records.where("record_type = 'response'"), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "coalesce(payload.bytes, response.payload.bytes) AS payload_bytes",
        "coalesce(payload.digest, response.payload.digest) AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
    )


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality_rules(read_table(spark, sf_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan the documents with a new ledger and return the counts and spans of the secrets in each."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    return ledger.scan(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, reusing shared chunks, and decode it again."""
    return decode_documents(
        encode_documents(read_table(spark, sf_dir, "documents"))
    ).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences, splitting long ones, and return each piece's position."""
    pieces = tokenize_into_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 75% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with boosted trees trained on the quality labels outside the holdout set."""
    features = store(extract_quality_features(read_table(spark, sf_dir, "documents")))
    model = fit_quality_model(
        features, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
