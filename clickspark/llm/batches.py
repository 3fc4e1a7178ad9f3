"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WHITESPACE = b" \t\n\v\f\r"


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets, including the end offset, of a binary array without nulls."""
    is_large_binary = pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_binary else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def flatten_binary_with_spaces(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_binary`, but append a space to each value so that no word spans two values."""
    return flatten_binary(
        pc.binary_join_element_wise(values.cast(pa.binary()), b"", b" ")
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair (i, j) with j < counts[i], in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows with equal keys, followed by the end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


class WorkerSingleton[T]:
    """An object built once per Python worker from broadcast arguments of bounded size, and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., T], *parts: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"parts": parts})

    def get(self) -> T:
        # A worker caches a broadcast's value for as long as its tasks use the broadcast.
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["parts"])
        return state["built"]


class GenerationalCache[T]:
    """A two-generation cache of results for short byte strings, in which frequently used keys are never evicted."""

    LONGEST_KEY = 64

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[T]], generation: int = 340_000
    ):
        self._compute = compute
        self._generation = generation
        self._young: dict[bytes, T] = {}
        self._old: dict[bytes, T] = {}

    def apply(self, keys: pa.Array, result_type: pa.DataType) -> pa.Array:
        """Return the result for each key, converting only distinct keys to Python and computing only cache misses."""
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._young) + len(distinct_keys) // 2 > self._generation:
            self._young, self._old = {}, self._young
        results = list(map(self._young.get, distinct_keys))
        miss_indices = []
        for i in [i for i, result in enumerate(results) if result is None]:
            key = distinct_keys[i]
            if key in self._old:
                results[i] = self._young[key] = self._old.pop(key)
            else:
                miss_indices.append(i)
        for i, result in zip(
            miss_indices,
            self._compute([distinct_keys[i] for i in miss_indices]),
            strict=True,
        ):
            results[i] = result
            if len(distinct_keys[i]) <= self.LONGEST_KEY:
                self._young[distinct_keys[i]] = result
        return pa.array(results, result_type).take(encoded.indices)
