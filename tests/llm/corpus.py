"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.sources.local import create_local_df

_SYLLABLES = "ka lo mi ra ne su ti bé do wa schü en".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in ("", *_SYLLABLES) for a in _SYLLABLES
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 5) for rank in range(len(_VOCABULARY)))
)

# Column names that the operators use internally.
CLASHING_COLUMNS = "doc key row count id line number numbers blob findings hash group point words ids first".split()


def generate_text(seed: int, n_words: int = 120, words_per_line: int = 20) -> str:
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
    )
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "One two\tthree  four",
    "é😀 漢字　かな\xa0x y \x85z\x1c a\x00b İſK  'll 's\r\n\r\n  end ",
    "a <|endoftext|> b  <|endoftext|>\n\n<|endoftext|>c <|endof",
    "x" * 30_000,
    "again and " * 3_000,
    generate_text(10**6, 40_000),
]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = (
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    )
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return create_local_df(spark, full_rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` to ``df``, with the column name as its literal value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` runs Python code on the executors."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
