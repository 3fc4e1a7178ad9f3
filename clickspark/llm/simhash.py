"""Near-duplicate detection by SimHash (Charikar, 2002) with pigeonring filtering (Qin and Xiao, 2018).

The bits are arranged as a ring of m segments. If two fingerprints differ in at most t bits, then there is a segment
from which every chain of l consecutive segments contains at most l * t / m differing bits. With m = t + 1, that
first segment matches exactly and serves as a bucket key, and the longer chains prune the bucket's candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickspark.llm.batches import run_offsets
from clickspark.llm.documents import (
    DEFAULT_FIELDS,
    DOC_KEY,
    DocumentFields,
    join_doc_results,
)
from clickspark.operators.components import connected_components
from clickspark.operators.skew import HotKeys, join_salted
from clickspark.session import configure
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 1024
HASH_SEED = 42

# `ring` masks the bits that may still differ within the parent bucket, `start` is the index of that ring's
# matching segment, and `agreed` holds the values of all bits that the bucket's fingerprints are known to share.
_BUCKET_KEY = ["ring", "start", "agreed"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles. A short text is a single shingle; a null text or one without words gives zero.
    """

    def compute_simhash(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(utf8) for utf8 in texts.to_pylist()], pa.int64()
        )

    return simhash(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and no link is missed.
    `bucket_size` limits the work per task and does not affect the result.

    Null texts and texts without words have fingerprint zero and are linked as usual. Rows with a null id are
    also linked but never supply the `component_id`, which is null if all ids in the component are null. Duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size, fields)
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    labeled = join_salted(members, component_ids, ["component"], DOC_KEY)
    return labeled.select(F.col("id").alias(fields.id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Keep one row for the earliest document in each of the `near_duplicate_groups`, preserving all columns."""
    members = _assign_components(docs, shingle_words, max_distance, bucket_size, fields)
    earliest = (
        members.groupBy("component")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )
    retained_docs, key = join_doc_results(docs, earliest, fields, "inner")
    duplicate_keys = members.groupBy(*DOC_KEY).count().filter(F.col("count") > 1)
    return (
        retained_docs
        if duplicate_keys.isEmpty()
        else retained_docs.dropDuplicates([key])
    ).drop(key)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same connectivity as all pairs within `max_distance`.

    A bucket with more than `bucket_size` fingerprints is split instead of searched. Its fingerprints differ only in
    the bits outside its key, so those bits form a smaller ring that splits it again, as often as needed. A searched
    bucket emits one edge per linked fingerprint, regardless of how many pairs match.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "the distance must not be negative, and a bucket must hold 2 ** distance fingerprints"
        )
    schema = "fingerprint bigint, ring bigint, start bigint, agreed bigint, rest bigint"
    pending = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("ring"))
    edge_dfs = []
    while True:
        entries = materialize(
            pending.distinct().mapInArrow(
                lambda batches: _assign_buckets(batches, max_distance), schema
            )
        )
        release_materialized(pending)
        oversized_counts = (
            entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > bucket_size)
        )
        oversized_buckets, metrics = materialize_with_metrics(
            oversized_counts, buckets=F.count("*")
        )
        searchable = entries
        if metrics["buckets"]:
            hot_keys = HotKeys(oversized_buckets, _BUCKET_KEY)
            searchable = join_salted(
                entries,
                oversized_buckets,
                _BUCKET_KEY,
                ["fingerprint"],
                "left_anti",
                hot_keys,
            )
            overflow = join_salted(
                entries,
                oversized_buckets,
                _BUCKET_KEY,
                ["fingerprint"],
                "left_semi",
                hot_keys,
            )
            pending = materialize(
                overflow.select("fingerprint", F.col("rest").alias("ring"))
            )
        buckets = (
            searchable.drop("rest")
            .repartition(*_BUCKET_KEY)
            .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
        )
        edge_dfs.append(
            materialize(
                buckets.mapInArrow(
                    lambda batches: _find_partition_edges(batches, max_distance),
                    "a bigint, b bigint",
                )
            )
        )
        release_materialized(entries, oversized_buckets)
        if not metrics["buckets"]:
            return reduce(DataFrame.union, edge_dfs)


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_size: int,
    fields: DocumentFields,
) -> DataFrame:
    """Return each row's `id`, document key and `fingerprint`, with an arbitrary numeric `component` label."""
    configure(docs.sparkSession)
    simhash = fingerprint(F.col(fields.text), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col(fields.id).alias("id"), *fields.key(), simhash)
    )
    components = connected_components(
        build_hamming_edges(fingerprints, max_distance, bucket_size)
    )
    joined = join_salted(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        DOC_KEY,
        "left",
    )
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    release_materialized(fingerprints)
    return members


def _segment_masks(rings: np.ndarray, num_segments: int) -> np.ndarray:
    """Split each ring into `num_segments` consecutive segments of near-equal size and return their bitmasks."""
    unique_rings, inverse = np.unique(rings, return_inverse=True)
    bits = np.int64(1) << np.arange(64)
    masks = [
        [
            segment.sum()
            for segment in np.array_split(bits[ring & bits != 0], num_segments)
        ]
        for ring in unique_rings
    ]
    return np.array(masks, np.int64).reshape(-1, num_segments)[inverse]


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rings = batch["ring"].to_numpy()
        for start, segment in enumerate(_segment_masks(rings, max_distance + 1).T):
            remaining_mask = rings & ~segment
            bucket_key = {
                "ring": rings,
                "start": np.full(len(rings), start),
                "agreed": fingerprints & ~remaining_mask,
            }
            yield pa.record_batch(
                {"fingerprint": fingerprints, **bucket_key, "rest": remaining_mask}
            )


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in a sorted partition, buffering each batch's last bucket because it may continue in the next."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEY)],
            ]
        )
        last_bucket_start = run_offsets(*rows[1:])[-2]
        buffered = rows[:, last_bucket_start:]
        yield _spanning_edges(*rows[:, :last_bucket_start], max_distance)
    yield _spanning_edges(*buffered, max_distance)


def _spanning_edges(
    fingerprints: np.ndarray,
    rings: np.ndarray,
    starts: np.ndarray,
    shared_bits: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Run union-find within complete buckets and link each non-root fingerprint to the first in its component."""
    num_segments = max_distance + 1
    rotated_masks = np.take_along_axis(
        _segment_masks(rings, num_segments),
        (starts[:, None] + np.arange(num_segments)) % num_segments,
        axis=1,
    )
    chain_masks = np.bitwise_or.accumulate(rotated_masks, axis=1).T.view(np.uint64)
    bounds = run_offsets(rings, starts, shared_bits)
    ends = np.repeat(bounds[1:], np.diff(bounds))

    root = np.arange(len(fingerprints))
    rows, offset = root.copy(), 1
    while (rows := rows[rows + offset < ends[rows]]).size:
        a = rows
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        for length in range(2, num_segments):
            viable = (
                np.bitwise_count(diff_bits & chain_masks[length - 1][a])
                <= length * max_distance // num_segments
            )
            a, diff_bits = a[viable], diff_bits[viable]
        a = a[np.bitwise_count(diff_bits) <= max_distance]
        while (a := a[root[a] != root[a + offset]]).size:
            np.minimum.at(
                root,
                np.maximum(root[a], root[a + offset]),
                np.minimum(root[a], root[a + offset]),
            )
            while (root[root] != root).any():
                root = root[root]
        offset += 1
    has_parent = root != np.arange(len(root))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[root[has_parent]]}
    )
