"""Vectorized byte-level BPE for batches of plain (letters-only) words.

Most cache misses are rare words of ordinary letters, and the tokenizer library takes several times longer
to preprocess such a word than this module takes to apply its merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickspark.llm.batches import (
    to_binary_array,
    expand_counts,
    flatten_binary,
    lengths_to_offsets,
)

ID_BYTES = 4

_MAX_WORD_LENGTH = 32
# Covers the Latin, Greek and Cyrillic letters, which never combine with one another.
_MAX_LETTER_CODE_POINT = 0x52F


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


class BpeWordEncoder:
    """Encodes plain words using the BPE `model` section of a tokenizer's JSON file.

    `split` is the tokenizer's pre-tokenization function. It is probed to detect whether case and a leading space
    are preserved, and which letters pass through unchanged within a word. Only words made of those letters are
    considered plain. For an unsupported tokenizer, no word is plain.
    """

    def __init__(self, model: dict, split: Callable[[str], list[str]]):
        self._pattern = None
        byte_chars = _bytes_to_unicode()
        word_suffix = model.get("end_of_word_suffix") or ""
        has_unsupported_options = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        vocabulary = model["vocab"]
        alphabet = [
            char + suffix for char in byte_chars for suffix in ("", word_suffix)
        ]
        if (
            model.get("type") != "BPE"
            or has_unsupported_options
            or not all(symbol in vocabulary for symbol in alphabet)
        ):
            return
        self._inner, self._final = (
            np.array([vocabulary[char + suffix] for char in byte_chars])
            for suffix in ("", word_suffix)
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        self._folds_case = split("A") == ["a"]
        self._drops_space = split(" a") == ["a"]
        letters = [
            letter
            for letter in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
            if letter.isalpha()
        ]
        for template in (" a{}a", "{}a", "a{}"):
            words = [template.format(letter) for letter in letters]
            normalized = self._prepare(pa.array(words)).to_pylist()
            expected_tokens = [
                "".join(byte_chars[byte] for byte in word.encode())
                for word in normalized
            ]
            letters = [
                letter
                for letter, word, expected in zip(letters, words, expected_tokens)
                if split(word) == [expected]
            ]
            if not letters:
                return
        if self._pairs.is_unique:
            self._pattern = f"^ ?[{''.join(letters)}]+$"

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that `encode` supports."""
        if not self._pattern:
            return np.zeros(len(words), bool)
        within_max_length = np.asarray(pc.binary_length(words)) <= _MAX_WORD_LENGTH
        return within_max_length & np.asarray(
            pc.match_substring_regex(words, self._pattern)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word, packed as little-endian 32-bit integers.

        Words of equal length are processed as one matrix, longest first. Each row applies its highest-priority
        merge and moves to the matrix that is one symbol shorter, or is finished if no merge applies.
        """
        data, offsets = flatten_binary(self._prepare(words))
        word_lengths = np.diff(offsets)
        last_byte_idx = offsets[1:] - 1
        symbols = self._inner[data]
        symbols[last_byte_idx] = self._final[data[last_byte_idx]]
        token_counts = np.ones(len(words), np.int64)
        max_length = word_lengths.max()
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, max_length), np.int64)
        for length in range(max_length, 1, -1):
            columns = np.arange(length)
            new_rows = np.flatnonzero(word_lengths == length)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, symbols[offsets[new_rows, None] + columns]])
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # A pair without a merge has rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_pos]
            finished = np.flatnonzero(best_ranks < 0)
            active = np.flatnonzero(best_ranks >= 0)
            (
                symbols[offsets[rows[finished], None] + columns],
                token_counts[rows[finished]],
            ) = (matrix[finished], length)
            rows = rows[active]
            matrix = matrix[active]
            merge_pos = merge_pos[active]
            matrix = np.where(
                columns[:-1] < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), merge_pos] = self._merged[best_ranks[active]]
        symbols[offsets[rows]] = matrix[:, 0]
        word_idx, token_pos = expand_counts(token_counts)
        return to_binary_array(
            symbols[offsets[word_idx] + token_pos].astype("<u4"),
            lengths_to_offsets(token_counts) * ID_BYTES,
        )

    def _prepare(self, words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words) if self._folds_case else words
        return pc.ascii_ltrim(words, " ") if self._drops_space else words
