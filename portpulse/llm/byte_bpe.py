"""Apply a byte-level BPE tokenizer from the ``tokenizers`` library to entire Arrow columns."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from portpulse.llm.buffers import (
    RaggedArray,
    ragged_from_binary,
    gather_ranges,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = "<u4"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 2_000
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words in the Latin, Greek and Cyrillic scripts, whose character classes are stable across Unicode versions.
_PLAIN_WORD_PATTERN = r"^[\x00-\x{04FF}]{1,100}$"
_WORD_SEPARATOR = "\uffff"


def find_word_ends(texts: RaggedArray) -> np.ndarray:
    """Return a boolean mask of the byte offsets in UTF-8 texts at which a text or word ends.

    A word ends before a space or line feed that follows a character known not to be whitespace. The pre-tokenization
    regex never matches across such a boundary, so the two sides can be encoded independently.
    """
    data = texts.values
    candidates = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    non_space = (
        ((prev1 > 0x20) & (prev1 < 0x80))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | ((prev3 > 0xE3) & (prev3 < 0xF0))
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[candidates[non_space]] = is_end[texts.offsets] = True
    return is_end


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points from 256 up, which vocabularies substitute for unprintable bytes, back to those bytes."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable, 256))


def _check_lossless(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        config["model"]["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \n")
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalization, prefix space or spaced special tokens works here."
        )


class ByteBpe:
    """A tokenizer that matches ``tokenizers`` for a JSON ``config``, which must describe a lossless byte-level BPE.

    Words repeat often, so each task caches their token IDs. If the IDs follow merge rank order, as they do after
    training, plain words are encoded with ``tiktoken``, which produces the same IDs ten times as fast. Both backends
    are initialized lazily, so an unused instance can be serialized and sent to executors.
    """

    def __init__(self, config: str) -> None:
        parsed = json.loads(config)
        _check_lossless(parsed)
        self._config = config
        self._splits_words = parsed["pre_tokenizer"].get("use_regex", True)
        vocab = parsed["model"]["vocab"]
        byte_map = _build_unicode_to_byte_map()
        self._special = {
            token["id"]: token["content"] for token in parsed["added_tokens"]
        }
        bytes_by_id = {
            i: t.translate(byte_map).encode("latin-1")
            for t, i in vocab.items()
            if i not in self._special
        }
        bytes_by_id |= {i: token.encode() for i, token in self._special.items()}
        self._token_bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )
        self.token_sizes = pc.binary_length(self._token_bytes).to_numpy()
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in parsed["model"]["merges"]
        ]
        self._is_ranked = merge_ids == sorted(set(merge_ids)) and len(
            bytes_by_id
        ) == 256 + len(merge_ids) + len(self._special)
        self._forget_words()

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {
            token: i
            for i, token in enumerate(self._token_bytes.to_pylist())
            if token and i not in self._special
        }
        separator = {_WORD_SEPARATOR: len(self._token_bytes)}
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = RaggedArray(
            np.empty(0, TOKEN_ID_DTYPE), lengths_to_offsets([])
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = np.array(
            pc.match_substring_regex(words.cast(pa.large_string()), _PLAIN_WORD_PATTERN)
        )
        for token in self._special.values():
            is_plain &= ~np.array(pc.match_substring(words, token))
        return is_plain & (self._splits_words and self._is_ranked)

    def _learn(self, words: pa.Array, n_plain: int) -> None:
        """Encode new words and cache their token IDs. The first ``n_plain`` words use the ``tiktoken`` fast path."""
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        if n_plain:
            ids = self._fast.encode_to_numpy(
                _WORD_SEPARATOR.join(strings[:n_plain]), allowed_special="all"
            )
            parts.append(ids[ids < len(self._token_bytes)])
        for start in range(n_plain, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            encoding = self._general.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(parts)
        ends = np.searchsorted(
            lengths_to_offsets(self.token_sizes[ids]),
            ragged_from_binary(words).offsets[1:],
        )
        cached_ids, offsets = self._word_ids
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = RaggedArray(
            np.concatenate([cached_ids, ids]),
            np.concatenate([offsets, len(cached_ids) + ends]),
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text to token IDs, without adding special tokens."""
        word_offsets = (
            np.flatnonzero(find_word_ends(texts))
            if self._splits_words
            else np.unique(texts.offsets)
        )
        words = RaggedArray(texts.values, word_offsets).to_binary().dictionary_encode()
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or len(self._word_ids.values) > 8 * _MAX_CACHED_WORDS
        ):
            self._forget_words()
        batch_indices = (
            pc.index_in(self._words, value_set=words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(words.dictionary), -1)
        cache_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_rows < 0)
        is_plain = self._are_plain(words.dictionary.take(misses))
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_rows[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.dictionary.take(misses), np.count_nonzero(is_plain))
        cached_ids, offsets = self._word_ids
        word_indices = words.indices.to_numpy()
        word_tokens = gather_ranges(
            cached_ids,
            offsets[cache_rows][word_indices],
            offsets[cache_rows + 1][word_indices],
        )
        return RaggedArray(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(word_offsets, texts.offsets)],
        )

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        """Decode each row of token IDs to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        data, token_offsets = ragged_from_binary(self._token_bytes.take(ids.values))
        texts = RaggedArray(data, token_offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Load a tokenizer file, by default the 50k tokenizer in ``$TOKENIZER_DIR``. Only the driver needs the file."""
    return ByteBpe(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )
