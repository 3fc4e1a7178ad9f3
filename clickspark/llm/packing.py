"""Packing of tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import (
    GenerationalCache,
    WorkerSingleton,
    to_binary_array,
    expand_counts,
    flatten_binary,
    lengths_to_offsets,
)
from clickspark.llm.documents import DEFAULT_FIELDS, DocumentFields
from clickspark.llm.pretokens import Pretokenizer, read_tokenizer_file
from clickspark.llm.word_merges import ID_BYTES
from clickspark.session import configure

BYTES_PER_POOL = 8_000_000

# Approximate overhead per piece, in equivalent bytes of text. This bounds the size of a pool of tiny documents.
_BYTES_PER_PIECE = 200
_PIECE_COLUMNS = (
    "id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    bytes_per_pool: int = BYTES_PER_POOL,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most `capacity` tokens.

    Each document is encoded with a `tokenizers` JSON file and terminated with `eos_id`. It is split only at
    multiples of `capacity`, so a document that fits in a sequence is never split. Returns one row per piece: the
    document id, the piece's `start` in the document, its `length`, `doc_tokens`, its `tokens` as little-endian
    32-bit integers, and its `sequence_id` and `offset`. Sequence ids are unique but not consecutive.

    Pieces are hash-partitioned into pools of about `bytes_per_pool` of text, and each pool is packed independently.
    This shuffles tokens once, mixes sources, and makes the result independent of input partitioning and retries.

    Null or empty text encodes to just `eos_id`. Every row is packed, including duplicates and rows with null ids.
    Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = WorkerSingleton(
        configure(docs.sparkSession),
        _DocumentEncoder,
        read_tokenizer_file(tokenizer_path),
        eos_id,
    )
    texts = docs.select(
        F.col(fields.id).cast("long").alias("id"), fields.utf8().alias("text")
    )
    estimated_bytes = (
        texts.agg(F.sum(F.length("text") + _BYTES_PER_PIECE)).first()[0] or 0
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary(encoder.get().encode(batch["text"]))
            token_counts = np.diff(offsets) // ID_BYTES
            doc_indices, piece_indices = expand_counts(-(-token_counts // capacity))
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity * ID_BYTES, len(data)
            )
            columns = {
                "id": batch["id"].take(doc_indices),
                "start": piece_indices * capacity,
                "length": np.diff(bounds) // ID_BYTES,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "doc_tokens": token_counts[doc_indices],
                    "tokens": to_binary_array(data, bounds),
                }
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool, [(name, "ascending") for name in ("id", "start", "tokens")]
        ).to_numpy()
        lengths = pool["length"].to_numpy()
        bins = pack_bins(lengths[order].tolist(), capacity)
        bin_indices, positions_in_bin = expand_counts(
            np.array([len(items) for items in bins])
        )
        rows = order[np.concatenate(bins)]
        starts = lengths_to_offsets(lengths[rows])[:-1]
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        sequence_ids[rows] = (pool["pool"][0].as_py() << 32) + bin_indices
        offsets[rows] = starts - starts[np.arange(len(rows)) - positions_in_bin]
        return (
            pool.drop_columns("pool")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_COLUMNS)
    pools = pieces.withColumn(
        "pool",
        F.pmod(
            F.xxhash64("id", "start", "tokens"), estimated_bytes // bytes_per_pool + 1
        ),
    )
    packed = pools.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECE_COLUMNS}, sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", fields.id)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `tokens` padded to `capacity` and `piece_lengths`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "tokens")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    tokens = F.aggregate(
        F.col("pieces.tokens"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(tokens, capacity * ID_BYTES, F.lit(struct.pack("<I", pad_id)))
    return sequences.select(
        "sequence_id",
        padded.alias("tokens"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced bins of at most `capacity` and return the item indices in each bin.

    No length may exceed `capacity`. Differencing starts with the fewest bins that could hold the total length, so
    at least one bin is within capacity. Items in overflowing bins are repartitioned over as many bins as they need
    until none remain.
    """
    bins, pending = [], list(range(len(lengths)))
    while pending:
        sizes = [lengths[i] for i in pending]
        overflow = []
        for load, items in karmarkar_karp_partition(sizes, -(-sum(sizes) // capacity)):
            indices = [pending[item] for item in items]
            if load > capacity:
                overflow += indices
            else:
                bins.append(indices)
        pending = overflow
    return bins


def karmarkar_karp_partition(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_bins` balanced bins and return each bin's load and item indices.

    Every item starts as its own partial partition. The two with the greatest imbalance between their fullest
    and emptiest bins are merged, pairing the fullest bins of one with the emptiest of the other, until one is
    left. A partial partition is a heap of only its non-empty bins, so merge cost scales with the smaller side.
    """
    heap = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapify(heap)
    while len(heap) > 1:
        (_, index, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            heap
        ), heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        smaller.sort(reverse=True)
        num_empty = num_bins - len(larger)
        merged = smaller[:num_empty]
        for load, items in smaller[num_empty:]:
            other_load, other_items = heappop(larger)
            other_items += items
            merged.append((load + other_load, other_items))
            max_load = max(max_load, load + other_load)
        for merged_bin in merged:
            heappush(larger, merged_bin)
        imbalance = max_load - (larger[0][0] if len(larger) == num_bins else 0)
        heappush(heap, (-imbalance, index, max_load, larger))
    return heap[0][3] if heap else []


class _DocumentEncoder:
    """Encodes texts as token ids followed by the EOS id, using a per-worker pre-token cache."""

    def __init__(self, tokenizer_json: bytes, eos_id: int):
        self._pretokenizer = Pretokenizer(tokenizer_json)
        self._end = struct.pack("<I", eos_id)
        self._cache = GenerationalCache(self._pretokenizer.encode)

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = self._pretokenizer.cut(texts)
        data, bounds = flatten_binary(self._cache.apply(pretokens, pa.binary()))
        return pc.binary_join_element_wise(
            to_binary_array(data, bounds[offsets]), self._end, b""
        )
