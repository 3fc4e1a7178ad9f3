"""Vectorized word splitting, joining and hashing for Arrow batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from clickspark.llm.batches import (
    WHITESPACE,
    to_binary_array,
    byte_lookup_table,
    expand_counts,
    flatten_binary,
    lengths_to_offsets,
    flatten_binary_with_spaces,
)

_IS_NON_WHITESPACE = ~byte_lookup_table(WHITESPACE)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace. Return the words, each with one trailing space, and each text's offset into them."""
    data, offsets = flatten_binary_with_spaces(texts)
    is_word_byte = _IS_NON_WHITESPACE[data]
    is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
    normalized = np.where(is_word_byte, data, np.uint8(ord(" ")))[
        is_word_byte | is_word_end
    ]
    byte_offsets = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)
    return to_binary_array(normalized, byte_offsets), np.searchsorted(
        np.flatnonzero(is_word_end), offsets
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the output of `split_words` back into texts, keeping the space after each text's last word."""
    data, byte_offsets = flatten_binary(words)
    return to_binary_array(data, byte_offsets[offsets])


def join_word_spans(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each span of words into one text. Spans may overlap."""
    span_idx, word_pos = expand_counts(lengths)
    return join_words(
        words.take(starts[span_idx] + word_pos), lengths_to_offsets(lengths)
    )


def factorize_and_hash(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary code and 64-bit hash. Codes are only comparable within this array."""
    encoded = values.dictionary_encode()
    uniques = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    return (
        codes,
        np.fromiter(map(xxh3_64_intdigest, uniques), np.uint64, len(uniques))[codes],
    )
