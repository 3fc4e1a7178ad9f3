"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's frequent pre-tokens. The second
is a per-worker cache that falls back to the tokenizer on a miss. Pre-tokens are never exploded into
rows: to find the frequent ones, each task emits a single fixed-size summary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import (
    GenerationalCache,
    WorkerSingleton,
    flatten_binary,
    lengths_to_offsets,
)
from clickspark.llm.documents import DEFAULT_FIELDS, DocumentFields, with_struct_fields
from clickspark.llm.pretokens import Pretokenizer, read_tokenizer_file
from clickspark.llm.word_merges import ID_BYTES
from clickspark.session import configure

TABLE_ENTRIES = 65_535

_MAX_ENTRY_BYTES = 15
_SUMMARIES_PER_MERGE = 8
_SUMMARY_SCHEMA = pa.schema({"pretoken": pa.binary(), "count": pa.int64()})
_SUMMARY_COLUMNS = "pretoken array<binary>, count array<bigint>"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, counting with a `tokenizers` JSON file and without adding BOS or EOS tokens.

    Each special token in a text counts as one token, and nothing is truncated. The broadcast table holds at most
    `table_entries` pre-tokens, at about 34 bytes each, and affects only performance.

    Null and empty texts have no tokens. Rows are counted independently, so ids and duplicates do not matter. See
    `documents` for how other columns are handled.
    """
    spark = configure(docs.sparkSession)
    tokenizer_definition = read_tokenizer_file(tokenizer_path)
    frequent_pretokens = find_frequent_pretokens(
        docs, tokenizer_definition, table_entries, fields
    )
    token_counts = [
        len(ids) // ID_BYTES
        for ids in Pretokenizer(tokenizer_definition).encode(frequent_pretokens)
    ]
    counter = WorkerSingleton(
        spark,
        _TokenCounter,
        tokenizer_definition,
        *TokenCountTable.build(frequent_pretokens, token_counts).arrays,
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.get().count(texts))

    n_bytes = F.octet_length(fields.content()).cast("long")
    return with_struct_fields(
        docs,
        F.struct(
            n_bytes.alias("n_bytes"), token_count(fields.utf8()).alias("n_tokens")
        ),
    )


def find_frequent_pretokens(
    docs: DataFrame,
    tokenizer_definition: bytes,
    max_entries: int,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> list[bytes]:
    """Return up to `max_entries` short pre-tokens, including all with a corpus frequency above 1 / (max_entries + 1)."""
    pretokenizer = WorkerSingleton(
        docs.sparkSession, Pretokenizer, tokenizer_definition
    )

    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        counts = pa.table(
            pretokenizer.get().cut(batch.column(0))[0].value_counts().flatten(),
            schema=_SUMMARY_SCHEMA,
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(counts["pretoken"]), _MAX_ENTRY_BYTES)
        )

    def flatten_summaries(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(
            [column.flatten() for column in batch.columns], schema=_SUMMARY_SCHEMA
        )

    texts = docs.select(fields.utf8())
    summaries = texts.mapInArrow(
        lambda batches: _merge_into_summary(map(count_pretokens, batches), max_entries),
        _SUMMARY_COLUMNS,
    )
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
        repartitioned = summaries.repartition(num_partitions)
        summaries = repartitioned.mapInArrow(
            lambda batches: _merge_into_summary(
                map(flatten_summaries, batches), max_entries
            ),
            _SUMMARY_COLUMNS,
        )
    return [
        bytes(pretoken)
        for summary in summaries.select("pretoken").collect()
        for pretoken in summary.pretoken
    ]


def _merge_into_summary(
    partial_counts: Iterable[pa.Table], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into a single-row Misra-Gries summary (Agarwal et al., 2012)."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for counts in partial_counts:
        merged = (
            pa.concat_tables([summary, counts])
            .group_by("pretoken", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = merged["count_sum"].to_numpy()
        if len(totals) > max_entries:
            totals = totals - np.partition(totals, -max_entries - 1)[-max_entries - 1]
        summary = pa.table([merged["pretoken"], totals], schema=_SUMMARY_SCHEMA).filter(
            totals > 0
        )
    offsets = pa.array([0, len(summary)], pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in summary.columns
    ]
    yield pa.record_batch(list_columns, names=_SUMMARY_SCHEMA.names)


class TokenCountTable:
    """An open-addressing hash table that maps short pre-tokens to their token counts.

    A key packs the pre-token's bytes and length into two 64-bit words, so hash collisions never cause
    false matches. A token count of 0 marks an empty slot.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, token_counts: np.ndarray):
        self.arrays = self._low, self._high, self._lengths = low, high, token_counts

    @classmethod
    def build(cls, pretokens: list[bytes], token_counts: list[int]) -> TokenCountTable:
        capacity = 2 << len(pretokens).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        low, high = _pack_keys(pa.array(pretokens, pa.binary()))
        for entry, slot in enumerate(table._first_slots(low, high).tolist()):
            if token_counts[entry] <= np.iinfo(np.uint8).max:
                while table._lengths[slot]:
                    slot = (slot + 1) % capacity
                table._low[slot], table._high[slot], table._lengths[slot] = (
                    low[entry],
                    high[entry],
                    token_counts[entry],
                )
        return table

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high = _pack_keys(pretokens)
        token_counts = np.zeros(len(low), np.int64)
        rows = np.arange(len(low))
        slots = self._first_slots(low, high)
        while rows.size:
            slot_values = self._lengths[slots]
            is_match = (self._low[slots] == low[rows]) & (
                self._high[slots] == high[rows]
            )
            token_counts[rows] = slot_values * is_match
            collisions = np.flatnonzero((slot_values > 0) & ~is_match)
            rows = rows[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return token_counts

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = low * _HASH_MULTIPLIER + high
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(65 - len(self._lengths).bit_length())).astype(
            np.int64
        )


def _pack_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and length into a key. Longer ones get a sentinel length that never matches."""
    data, offsets = flatten_binary(pretokens)
    padded = np.pad(data, (0, 16))
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _MAX_ENTRY_BYTES + 1)
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high | sizes.astype(np.uint64) << np.uint64(56)


class _TokenCounter:
    """Per-worker token counter that checks the broadcast table first and falls back to a local cache."""

    def __init__(self, tokenizer_definition: bytes, *table: np.ndarray):
        self._pretokenizer = pretokenizer = Pretokenizer(tokenizer_definition)
        self._table = TokenCountTable(*table)
        self._cache = GenerationalCache(
            lambda pretokens: [
                len(ids) // ID_BYTES for ids in pretokenizer.encode(pretokens)
            ]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = self._pretokenizer.cut(texts)
        token_counts = self._table.look_up(pretokens)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self._cache.apply(
            pretokens.take(misses), pa.int64()
        ).to_numpy()
        return np.diff(lengths_to_offsets(token_counts)[offsets])
