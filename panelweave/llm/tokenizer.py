"""Wrap a BPE tokenizer from the ``tokenizers`` library for use in Spark tasks."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelweave.llm.frames import WorkerCachedObject

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

# Each worker caches token ids for at most this many words, using about 100 MB.
MAX_CACHED_WORDS = 600_000

# Longer strings without spaces, such as Chinese sentences or encoded blobs, rarely recur and are not cached.
MAX_CACHED_WORD_BYTES = 48

# Latin-1 letters and common trailing punctuation.
_LETTERS = (
    "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100)))) + string.ascii_letters
)
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def shared_codec(
    spark: SparkSession, path: str | None = None
) -> WorkerCachedObject[Codec]:
    """Distribute a tokenizer definition to the executors, so they need no local copy of the file.

    Defaults to :data:`DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return WorkerCachedObject(spark, Codec, file.read_text("utf-8"))


class Codec:
    """Encoder and decoder that matches the library's output, without adding or skipping special tokens.

    Texts are never truncated or padded. Ids are passed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str, memo_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        can_cache_words = _encodes_word_by_word(self._tokenizer)
        self._memo = (
            _WordCache(self._tokenizer, memo_words) if can_cache_words else None
        )
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if self._memo is None:
            return _encode_uncached(self._tokenizer, text.decode())
        return b"".join(map(self._memo.__getitem__, text.split()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and a null list is treated as empty."""
        flat = ids.flatten()
        id_values = flat.fill_null(-1).to_numpy()
        in_vocab = (id_values >= 0) & (id_values < len(self._tokens))
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        offsets = np.r_[0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends)]
        if self._tokenizer.decoder is None:
            # Without a decoder, the library joins tokens with spaces.
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, self._tokens.take(id_values[in_vocab])
                ),
                " ",
            )
        sequences = pa.ListArray.from_arrays(offsets, id_values[in_vocab]).to_pylist()
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )


def to_id_lists(encoded: Sequence[bytes]) -> pa.ListArray:
    """Convert :meth:`Codec.encode` results to a column of integer lists."""
    offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<i4"))


class _WordCache(dict):
    """Cache of token ids by word, populated on first lookup.

    The library spends most of its time normalising and pre-tokenizing. A plain word needs neither, so its
    letters go straight to the BPE model, and the result is reused for any casing or trailing punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        super().__init__()
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): _pre_tokenize(tokenizer, letter)[0] for letter in _LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (plain_match := _PLAIN_WORD_PATTERN.fullmatch(text)):
            ids = _encode_uncached(self._tokenizer, text)
        elif (base_word := plain_match[1].lower()) != text:
            ids = self[base_word.encode()] + self[plain_match[2].encode()]
        else:
            normalized = text if text.isascii() else text.translate(self._spelling)
            ids = _pack_ids([token.id for token in self._tokenize(normalized)])
        if len(word) > MAX_CACHED_WORD_BYTES:
            return ids
        if len(self) >= self._capacity:
            # Evict the newest entries, since words first seen late tend to be the rarest.
            for _ in range(self._capacity // 8 + 1):
                self.popitem()
        self[word] = ids
        return ids


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer drops whitespace, ignores case and splits off trailing punctuation."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_token_chars = [
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        chars <= set(_LETTERS + _PUNCTUATION) or chars & set(string.whitespace)
        for chars in added_token_chars
    ):
        return False
    letters = "".join(
        piece
        for letter in _LETTERS.lower()
        for piece in _pre_tokenize(tokenizer, letter)
    )
    pieces = _pre_tokenize(
        tokenizer, _LETTERS + _PUNCTUATION + string.whitespace + _LETTERS
    )
    return pieces == [letters, _PUNCTUATION, letters] and letters.endswith(
        string.ascii_lowercase
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    return [
        piece
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
    ]


def _encode_uncached(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
