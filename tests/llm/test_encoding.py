"""Token ids and decoded texts must match the tokenizers library exactly, regardless of chunking."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portpulse.llm.buffers import ragged_from_binary
from portpulse.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, load_tokenizer
from portpulse.llm.chunks import (
    compute_chunk_digests,
    content_defined_chunks,
    retokenize_chunk_boundaries,
)
from portpulse.llm.encoding import decode_documents, encode_documents
from portpulse.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0　 \x85'.-sé漢😀1", "  ", "'ll", " the", "ing", "----", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=150).map("".join)


def encode_to_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


@pytest.fixture(
    scope="module",
    params=[True, False],
    ids=["split into words", "merging across words"],
)
def tokenizers(request, tokenizer) -> tuple[Tokenizer, ByteBpe]:
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["use_regex"] = request.param
    if not request.param:
        # Chain merges across spaces so that a chunk boundary affects tokens several words away.
        vocabulary = config["model"]["vocab"]
        merges = [["Ġ", "s"], ["Ġs", "Ġs"]]
        vocabulary["ĠsĠs"] = vocabulary.pop("".join(config["model"]["merges"].pop()))
        config["model"]["merges"] = merges + [
            merge for merge in config["model"]["merges"] if merge not in merges
        ]
    return Tokenizer.from_str(json.dumps(config)), ByteBpe(json.dumps(config))


def assert_repaired(
    tokenizers: tuple[Tokenizer, ByteBpe], texts: list[str], chunk_bytes: int
) -> None:
    reference, bpe = tokenizers
    text_bytes = ragged_from_binary(pa.array(texts))
    chunks, _ = content_defined_chunks(text_bytes, chunk_bytes)
    ids = retokenize_chunk_boundaries(
        bpe, text_bytes, bpe.encode(chunks).values, chunks.offsets
    )
    assert ids.to_binary().to_pylist() == [
        encode_to_bytes(reference, text) for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=4),
    chunk_bytes=st.sampled_from([2, 8, 40]),
)
def test_retokenized_chunks_match_full_text_encoding(tokenizers, texts, chunk_bytes):
    assert_repaired(tokenizers, texts, chunk_bytes)


def test_all_tokens_and_common_characters_match_reference_encoding(tokenizer):
    texts = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    texts += [
        f"a{c}s {c}{c} 1{c}2 .{c}'s  {c}\n{c}\n\n{c}"
        for c in map(chr, [*range(0x600), 0xFFFF])
    ]
    expected = [
        np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        for encoding in tokenizer.encode_batch(texts)
    ]
    assert (
        load_tokenizer()
        .encode(ragged_from_binary(pa.array(texts)))
        .to_binary()
        .to_pylist()
        == expected
    )


def test_retokenization_window_expands_until_tokens_match(tokenizers):
    assert_repaired(
        tokenizers,
        [
            generate_text(seed, 5) + " s" * (seed % 40) + " " + generate_text(seed, 9)
            for seed in range(400)
        ],
        16,
    )


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(1, 2_000)
    original_digests, shifted_digests = (
        set(
            compute_chunk_digests(
                content_defined_chunks(ragged_from_binary(pa.array([text])), 256)[0]
            )
        )
        for text in (passage, f"Other start. {passage} Other end.")
    )
    assert len(original_digests) > 30 and len(original_digests - shifted_digests) <= 3


def test_edge_case_rows_and_shared_passages_round_trip(spark, tokenizer):
    passage = generate_text(1, 400)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, passage),
        (4, "same id"),
        (4, "same id"),
    ]
    rows += [
        (100 + i, f"{generate_text(i, 30)} {passage}{generate_text(-i, 9)}")
        for i in range(2, 30)
    ] + [(99, generate_text(99, 300))]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = decode_documents(encode_documents(docs, chunk_bytes=128)).collect()
    assert Counter((row.doc_id, bytes(row.ids), row.text) for row in result) == Counter(
        (doc_id, encode_to_bytes(tokenizer, text), text or "") for doc_id, text in rows
    )
    shared_ratios = {
        row.doc_id: row.n_shared_chunks / row.n_chunks
        for row in result
        if (row.doc_id or 0) >= 99
    }
    assert shared_ratios.pop(99) == 0 and min(shared_ratios.values()) > 0.5
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0


def test_realistic_corpus_matches_reference_encoding(
    spark, corpus_dir, corpus, tokenizer
):
    rows = encode_documents(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).collect()
    assert {row.doc_id: bytes(row.ids) for row in rows} == {
        i: encode_to_bytes(tokenizer, text) for i, text in corpus.items()
    }


def test_ids_truncated_mid_character_match_reference_decoding(spark, tokenizer):
    ids = tokenizer.encode("a😀 b漢").ids
    rows = [
        (n, np.array(ids[:n], TOKEN_ID_DTYPE).tobytes()) for n in range(1, len(ids) + 1)
    ] + [(0, None)]
    decoded = decode_documents(
        create_local_df(spark, rows, "n INT, ids BINARY")
    ).collect()
    assert {row.n: row.text for row in decoded} == {
        n: tokenizer.decode(ids[:n], False) for n, _ in rows
    }


def test_rejects_lossy_tokenizer(tokenizer, tmp_path):
    lossy_path = tmp_path / "lossy.json"
    lossy_path.write_text(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(lossy_path))
