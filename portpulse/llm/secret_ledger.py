"""Incremental secret scanning that skips content already scanned with the same rule version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm.documents import nest_document, text_or_empty, unnest_document
from portpulse.llm.secret_rules import RULES, Rule, mask_secrets, scan_blobs
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.scratch import with_join_hint, store, workspace

_LEDGER_SCHEMA = """blob BINARY, rules ARRAY<STRING>,
    findings ARRAY<STRUCT<rule: STRING, start: BIGINT, secret_start: BIGINT, `end`: BIGINT>>"""
_MAX_BROADCAST_FINDINGS = 200_000


def _content_hash() -> Column:
    """Return the binary SHA-256 hash of a row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


class SecretLedger:
    """A Parquet table at ``folder`` that tracks scanned content hashes, the rule versions applied and their findings.

    The ledger stores offsets, never the secrets themselves. It is append-only and each row is self-contained, so an
    interrupted run only loses progress, and concurrent runs at worst write duplicate entries.

    The methods take a DataFrame with one row per file version, identified by the ``path`` columns and with its content
    in ``text``. Null text is treated as empty. Paths may be null or duplicated, and every row gets its own result.
    Empty input returns an empty result and writes no entries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give at least one rule, and no two of the same kind.")
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])
        FileSystem(spark, folder).make_folder(folder)

    def entries(self) -> DataFrame:
        """Return one row per scan: the ``blob`` hash, the versions of the ``rules`` applied and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(
        self, file_versions: DataFrame, path: Sequence[str] = ("doc_id",)
    ) -> None:
        """Scan the (content, rule version) pairs missing from the ledger and append the results.

        Pending work is determined from hashes alone. The text of each blob is then read from one representative path,
        so duplicate content is neither rescanned nor shuffled into a single task.
        """
        path_hash = F.xxhash64(*path).alias("supplier")
        hashed = file_versions.select(
            _content_hash().alias("blob"), path_hash, text_or_empty().alias("text")
        )
        blobs = hashed.groupBy("blob").agg(F.min("supplier").alias("supplier"))
        applied_flags = (
            F.bool_or(F.array_contains("rules", rule.version)) for rule in self._rules
        )
        scanned = (
            self.entries().groupBy("blob").agg(F.array(*applied_flags).alias("applied"))
        )
        with workspace(self._spark) as materialize:
            pending = materialize(
                blobs.join(scanned, "blob", "left").where(
                    "applied IS NULL OR array_contains(applied, false)"
                )
            )
            if pending.isEmpty():
                return
            missing_rules = F.filter(
                self._versions,
                lambda _, i: ~F.coalesce(F.get("applied", i), F.lit(False)),
            )
            to_scan = hashed.join(
                with_join_hint(pending), ["blob", "supplier"]
            ).withColumn("rules", missing_rules)
            scan_blobs(to_scan, self._rules).write.parquet(self._folder, mode="append")

    def _current_findings(self) -> DataFrame:
        """Return the current rule versions' ``findings`` for each ``blob`` that has any, with a join hint applied."""
        rank = F.array_position(self._versions, F.col("rule")).cast("int")
        exploded = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .where("rank > 0")
        )
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rank", "secret_start", "end"))
        )

        def with_kind(finding: Column) -> Column:
            kind = F.element_at(
                F.lit([rule.kind for rule in self._rules]), finding["rank"]
            )
            return F.struct(
                kind.alias("kind"),
                *(finding[x].alias(x) for x in ("start", "secret_start", "end")),
            )

        findings = store(
            exploded.groupBy("blob").agg(
                F.transform(sorted_findings, with_kind).alias("findings")
            )
        )
        return with_join_hint(findings, _MAX_BROADCAST_FINDINGS, like=exploded)

    def scan(
        self, file_versions: DataFrame, path: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return each row's ``path`` columns, ``blob`` hash and ``findings`` (possibly empty).

        Findings are sorted by ``start``, then by rule order, and each has a ``kind``. ``start`` and ``end`` (exclusive)
        are the zero-based code point offsets of the match. The secret itself begins at ``secret_start``.
        """
        self.update(file_versions, path)
        hashed = file_versions.select(
            F.struct(*path).alias("doc"), _content_hash().alias("blob")
        )
        joined = hashed.join(self._current_findings(), "blob", "left")
        return unnest_document(
            joined,
            blob=F.lower(F.hex("blob")),
            findings=F.coalesce("findings", F.array()),
        )

    def redact(
        self,
        file_versions: DataFrame,
        path: Sequence[str] = ("doc_id",),
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Update the ledger and return ``file_versions`` with each secret replaced by ``mask``, otherwise unchanged."""
        self.update(file_versions, path)
        joined = nest_document(file_versions, blob=_content_hash()).join(
            self._current_findings(), "blob", "left"
        )
        return unnest_document(
            joined, text=mask_secrets(F.col("doc.text"), F.col("findings"), mask)
        )
