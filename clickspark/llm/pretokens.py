"""Tokenizer file loading and pre-tokenization, so that pre-tokens can be encoded and cached independently."""

from __future__ import annotations

import json
import os
import struct
from itertools import batched, product
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickspark.llm.batches import (
    WHITESPACE,
    to_binary_array,
    byte_lookup_table,
    flatten_binary,
)
from clickspark.llm.word_merges import BpeWordEncoder

_IS_SPACE = byte_lookup_table(WHITESPACE)
_IS_ALPHANUMERIC = byte_lookup_table((ascii_letters + digits).encode())
_IS_PUNCTUATION = byte_lookup_table(b".,;:!?")
# Includes the separator control characters and the UTF-8 lead bytes of all non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"

_PRETOKENS_PER_CALL = 4096


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `$TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class Pretokenizer:
    """Wrapper around a `tokenizers` tokenizer that encodes pre-tokens instead of whole texts.

    Texts are split only at boundaries that can be determined from ASCII alone. The library splits the resulting
    pieces (such as "can't") further, using its own Unicode tables and special tokens. Tokenizers that merge text
    across these boundaries are detected at load time and receive whole texts instead.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        # Whitespace before a special token ends a text segment, so it splits differently than before a word.
        self._begins_word = ~byte_lookup_table(
            _WHITESPACE_LEAD_BYTES
            + b"".join(token.content.encode()[:1] for token in self._added)
        )
        self.cuts_texts = self._respects_cuts()
        self._merger = (
            BpeWordEncoder(json.loads(tokenizer_json)["model"], self._split)
            if self.cuts_texts
            else None
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split UTF-8 texts and return a flat array of pre-tokens with each text's offset into it."""
        return (
            self._cut(texts) if self.cuts_texts else (texts, np.arange(len(texts) + 1))
        )

    def encode(self, pretokens: list[bytes]) -> list[bytes]:
        """Encode each pre-token as little-endian 32-bit token ids, without BOS or EOS tokens."""
        texts = pa.array(
            [pretoken.decode(errors="replace") for pretoken in pretokens], pa.string()
        )
        encoded = np.empty(len(texts), object)
        is_plain = (
            self._merger.is_plain(texts) if self._merger else np.zeros(len(texts), bool)
        )
        if is_plain.any():
            encoded[is_plain] = self._merger.encode(texts.filter(is_plain)).to_numpy(
                zero_copy_only=False
            )
        for batch_indices in batched(np.flatnonzero(~is_plain), _PRETOKENS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts.take(list(batch_indices)).to_pylist(), add_special_tokens=False
            )
            for index, encoding in zip(batch_indices, encodings, strict=True):
                encoded[index] = struct.pack(f"<{len(encoding)}I", *encoding.ids)
        return encoded.tolist()

    def _split(self, text: str) -> list[str]:
        """Split text using the underlying tokenizer's normalizer and pre-tokenizer."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at ASCII boundaries.

        Boundaries fall before the last whitespace character preceding a word, after a newline preceding a word,
        and between an alphanumeric character and punctuation that follows it.
        """
        data, offsets = flatten_binary(texts)
        precedes_word = self._begins_word[data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_SPACE[data[:-1]] & precedes_word
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= (
            data[:-1] == ord("\n")
        ) & precedes_word | _IS_ALPHANUMERIC[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _respects_cuts(self) -> bool:
        """Check that the tokenizer splits at every `_cut` boundary, for all short sequences of character classes."""

        def pretokenize(text: str) -> list[str]:
            return [
                pretoken.decode()
                for pretoken in self._cut(pa.array([text.encode()]))[0].to_pylist()
            ]

        for token in self._added:
            is_wordlike = token.content.isalpha() or token.content.split() != [
                token.content
            ]
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or is_wordlike
                or len(pretokenize(token.content)) > 1
            ):
                return False
        if self._tokenizer.pre_tokenizer is None:
            return False
        probe_text = "".join(map("".join, product("s1é.' \n", repeat=4)))
        return self._split(probe_text) == [
            word
            for pretoken in pretokenize(probe_text)
            for word in self._split(pretoken)
        ]
