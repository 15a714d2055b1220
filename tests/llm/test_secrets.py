"""All credentials in this file are fake test data."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from portpulse.llm.queries import secret_findings
from portpulse.llm.secret_ledger import SecretLedger
from portpulse.llm.secret_rules import BASE_RULES, RULES, Rule
from portpulse.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_workers,
    with_clashing_columns,
)

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'😀é Token = "{HEX}" and\n😀 API_KEY:{ACCESS} x{HEX}',
    f"token=token: abcdefgh passwd=12345 secret'  :  '123456 {ACCESS[:-1]} {HEX[:23]} AKIA{ACCESS} ſecret=123456",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY----- ftp://me:hunter@example.org",
    "eyJub3QtcmVhbA.bm90LXJlYWw.bm90LXJlYWw " + f"{HEX} " * 3_000,
]


def expected_spans(text: str | None, rules=RULES) -> list[tuple[str, int, int]]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def count_findings(
    ledger: SecretLedger, versions_df, key_columns=("doc_id",)
) -> Counter:
    rows = ledger.scan(versions_df, key_columns).collect()
    return Counter(
        (row[: len(key_columns)], *((f.kind, f.start, f.end) for f in row.findings))
        for row in rows
    )


def test_findings_for_edge_case_rows_match_python_reference(spark, tmp_path):
    rows = [
        *enumerate(TEXTS + EDGE_CASE_TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
        (None, TEXTS[0]),
        (None, None),
    ]
    ledger = SecretLedger(spark, str(tmp_path))
    docs = with_clashing_columns(make_documents(spark, rows))
    assert (
        count_findings(ledger, docs.limit(0)) == Counter()
        and ledger.entries().count() == 0
    )
    assert count_findings(ledger, docs) == Counter(
        ((doc_id,), *expected_spans(text)) for doc_id, text in rows
    )
    assert ledger.entries().count() == len({text or "" for _, text in rows})
    assert {kind for text in TEXTS for kind, _, _ in expected_spans(text)} == {
        rule.kind for rule in RULES
    }
    assert not uses_python_workers(ledger.scan(docs))


def test_scans_only_new_content_and_rule_version_pairs(spark, tmp_path):
    def count_new_scans(rules, rows):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        counts_before = Counter(
            rule.partition("@")[0]
            for entry in ledger.entries().collect()
            for rule in entry.rules
        )
        findings = count_findings(
            ledger,
            create_local_df(spark, rows, "file STRING, commit INT, text STRING"),
            ("file", "commit"),
        )
        assert findings == Counter(
            ((file, commit), *expected_spans(text, rules))
            for file, commit, text in rows
        )
        return (
            Counter(
                rule.partition("@")[0]
                for entry in ledger.entries().collect()
                for rule in entry.rules
            )
            - counts_before
        )

    history = [("a", 1, TEXTS[0]), ("a", 2, "cleaned"), ("copy", 2, TEXTS[0])]
    assert count_new_scans(BASE_RULES, history) == {"assign": 2, "access": 2, "hex": 2}
    assert count_new_scans(BASE_RULES, history) == {}
    history += [("a", 3, TEXTS[0]), ("b", 3, TEXTS[1])]
    assert count_new_scans(BASE_RULES, history) == {"assign": 1, "access": 1, "hex": 1}
    assert count_new_scans([*BASE_RULES[:2], Rule("hex", "[0-9a-f]{16}")], history) == {
        "hex": 3
    }
    assert count_new_scans(BASE_RULES, history) == {}


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(
    spark, tmp_path
):
    rows = [(1, TEXTS[0]), (2, HEX), (3, None), (4, ""), (5, "plain"), (6, TEXTS[2])]
    docs = with_clashing_columns(make_documents(spark, rows))
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs, mask="[X]")
    assert sorted(redacted.drop("text").collect()) == sorted(
        docs.drop("text").collect()
    )
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        '😀é Token = "[X]" and\n😀 API_KEY:[X] x[X]',
        "[X]",
        None,
        "",
        "plain",
        "[X] ftp://me:[X]@example.org",
    ]


def test_rejects_duplicate_rule_kinds(spark, tmp_path):
    with pytest.raises(ValueError, match="same kind"):
        SecretLedger(spark, str(tmp_path), [Rule("a", "x"), Rule("a", "y")])


def test_query_counts_and_hashes_base_rule_spans(spark, corpus_dir, corpus):
    rows = secret_findings(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = expected_spans(corpus[row.doc_id], BASE_RULES)
        assert row[1:4] == tuple(
            sum(kind == rule.kind for kind, _, _ in spans) for rule in BASE_RULES
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
