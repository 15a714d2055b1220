from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from portpulse.llm.byte_bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    """Directory containing 1,000 realistic documents and their labels."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def labels(corpus_dir: str) -> dict[int, dict[str, int]]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")
