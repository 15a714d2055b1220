"""Secret detection rules, scanning and masking, implemented with built-in Spark functions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.binding import let


class Rule(NamedTuple):
    """A detection rule based on a Java regex, which must never match the empty string.

    Capture group ``group`` holds the secret and must end where the match ends. Matches are leftmost and
    non-overlapping. Those whose secret is shorter than ``min_chars`` are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that any change to the rule invalidates its earlier results."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)", 1),
)


def _match_lengths(text: Column, rule: Rule) -> Column:
    """Return, for each match, the lengths of the gap since the previous match, the match itself and its secret."""

    def measure_matches(matches: Column) -> Column:
        secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        parts = F.arrays_zip(gaps, matches, secrets).cast(
            "array<struct<gap: string, match: string, secret: string>>"
        )

        def to_lengths(part: Column, index: Column) -> Column:
            lengths = (
                F.length(part[name]).alias(name) for name in ("gap", "match", "secret")
            )
            return F.struct(
                F.lit(rule.version).alias("rule"), index.alias("number"), *lengths
            )

        return F.when(F.size(matches) > 0, F.transform(parts, to_lengths))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), measure_matches)


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each row's ``text`` with only the rule versions listed in its ``rules`` column.

    Returns ``blob``, ``rules`` and ``findings``. Each finding has its ``rule`` version and the zero-based code point
    offsets ``start``, ``secret_start`` and ``end``.
    """
    per_rule = (
        F.when(
            F.array_contains("rules", rule.version), _match_lengths(F.col("text"), rule)
        )
        for rule in rules
    )
    matches = blobs.select(
        "blob", "rules", F.inline_outer(F.flatten(F.array_compact(F.array(*per_rule))))
    )
    end = F.sum(F.col("gap") + F.col("match")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    with_offsets = matches.repartition("blob").distinct().withColumn("end", end)
    finding = F.expr(
        "struct(rule, `end` - match AS start, `end` - secret AS secret_start, `end`)"
    )
    min_chars = F.create_map(
        *(F.lit(value) for rule in rules for value in (rule.version, rule.min_chars))
    )
    is_long_enough = F.col("secret") >= min_chars[F.col("rule")]
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(is_long_enough, finding)).alias("findings")
    )


def mask_secrets(text: Column, findings: Column, mask: str) -> Column:
    """Replace each secret in ``findings`` with ``mask``. Overlapping or adjacent secrets are merged into one mask."""

    def secret_offsets(shift: int) -> Column:
        return F.flatten(
            F.transform(
                findings,
                lambda f: F.sequence(f["secret_start"] + shift, f["end"] - 1 + shift),
            )
        )

    starts = F.array_prepend(
        F.sort_array(F.array_except(findings["end"], secret_offsets(0))), 0
    )
    ends = F.array_append(
        F.sort_array(F.array_except(findings["secret_start"], secret_offsets(1))),
        F.length(text),
    )

    def slice_unmasked(chars: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.concat_ws("", F.slice(chars, start + 1, end - start)),
        )

    return F.when(
        F.size(findings) > 0, F.array_join(let(F.split(text, ""), slice_unmasked), mask)
    ).otherwise(text)
