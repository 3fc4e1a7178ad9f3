"""Token-level candidate filtering for the set-similarity join, in two interchangeable implementations.

A filter hashes each set's tokens, estimates their frequencies with a fixed number of hashed counters, sorts them
rarest first, and returns the prefix entries that pass the length, positional and bitmap filters against an entry
of any other set. Tokens whose hashes collide stay separate members of their set, so a collision only adds candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import (
    to_binary_array,
    expand_counts,
    flatten_binary,
    run_offsets,
)
from clickspark.llm.documents import let
from clickspark.llm.words import factorize_and_hash, split_words, join_word_spans
from clickspark.workspace import materialize, release_materialized, setting

# A rank packs a frequency level (the scaled logarithm of a counter) into the bits above a 32-bit hash.
_LEVELS_PER_DOUBLING = 2.5
_LEVEL_SHIFT = 32
_TOKENS_PER_COUNTER = 16
_COUNTERS_PER_PAGE = 4096
_ENTRIES_PER_SHARD = 200_000
_ENTRY_DTYPE = np.dtype(
    [
        ("token", "i8"),
        ("item", "i8"),
        ("size", "i4"),
        ("rest", "i4"),
        ("bits0", "u8"),
        ("bits1", "u8"),
    ]
)
# Spark rejects all subqueries in lambdas to guard against correlated ones. Ours is a single constant array.
_SUBQUERIES_IN_LAMBDAS_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)
# Aggregation is fastest for keys that fit in the first-level hash map, whose capacity can be raised to 2^20.
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter built on DataFrame functions. Texts must have at least one word and no whitespace but spaces.

    Every task receives at most `max_counters` counters, rounded up to a power of two, at 8 bytes each. Tokens
    that may have more than `block` entries bypass the filter, so its join has no hot keys.
    """

    threshold: Fraction
    words_per_token: int
    max_counters: int
    block: int

    def tokens(self, text: Column) -> Column:
        """Return the distinct shingles of `words_per_token` words in a text. A shorter text is a single shingle."""

        def build_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.words_per_token + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.array_join(
                    F.slice(words, start, self.words_per_token), " "
                ),
            )

        text_words = F.array_remove(F.split(text, " "), "")
        return F.array_distinct(
            text_words if self.words_per_token == 1 else let(text_words, build_shingles)
        )

    def hashed(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with its token `hashes` and token count, `size`."""
        hashes = F.transform(self.tokens(F.col("text")), lambda token: F.hash(token))
        return (
            texts.withColumn("hashes", hashes)
            .withColumn("size", F.size("hashes").cast("long"))
            .drop("text")
        )

    def hopeful(self, sets: DataFrame, total_tokens: int) -> DataFrame:
        """Return the materialized candidate entries: `item`, `token` and `rest`, the suffix length from that token.

        A semi join stops at the first match and emits no pairs, and both sides reuse one shuffle. Two sets only
        need to match on their first shared token, so pairs with the same `previous` token are skipped.
        """
        num_counters = self._counters(total_tokens)
        token = F.col("token")
        levels = _frequency_level_table(sets, num_counters, total_tokens)
        # Salt hot tokens into negative join keys to avoid skew. Applying this twice restores the token.
        salted_token = F.bitwise_not(token.bitwiseXOR(F.col("item")))
        may_be_first_match = (F.col("previous") < 0) | (
            F.col("previous") != F.col("other_previous")
        )
        is_candidate = (token < 0) | self.could_match(2) & (
            F.col("item") != F.col("other_item")
        ) & may_be_first_match
        with setting(sets.sparkSession, _SUBQUERIES_IN_LAMBDAS_CONF, "true"):
            entries = self._entries(sets, levels, num_counters)
            keyed = entries.withColumn(
                "token",
                F.when(token >= self._first_crowded(), salted_token).otherwise(token),
            )
            # Nullable columns would give each side its own null checks, which prevents shuffle reuse.
            keyed = keyed.fillna(0)
            matched = keyed.join(
                alias_as_other(keyed).hint("merge"),
                (token == F.col("other_token")) & is_candidate,
                "left_semi",
            )
            original_token = F.when(token < 0, salted_token).otherwise(token)
            candidates = materialize(
                matched.select("item", original_token.alias("token"), "rest")
            )
        release_materialized(levels)
        return candidates

    def could_match(self, bitmap_words: int) -> Column:
        """Apply the bitmap, length and positional filters to two entries of a token, using `bitmap_words` 64-bit words."""
        numerator, denominator = self.threshold.as_integer_ratio()
        size_sum = F.col("size") + F.col("other_size")
        bit_diffs = [
            F.bit_count(F.col(f"bits{w}").bitwiseXOR(F.col(f"other_bits{w}")))
            for w in range(bitmap_words)
        ]
        return (
            (
                reduce(lambda a, b: a + b, bit_diffs) * (denominator + numerator)
                <= size_sum * (denominator - numerator)
            )
            & (
                F.least("size", "other_size") * denominator
                >= F.greatest("size", "other_size") * numerator
            )
            & (
                F.least("rest", "other_rest") * (denominator + numerator)
                >= size_sum * numerator
            )
        )

    def _counters(self, total_tokens: int) -> int:
        return (
            1
            << min(
                self.max_counters - 1, total_tokens // _TOKENS_PER_COUNTER
            ).bit_length()
        )

    def _first_crowded(self) -> int:
        return int(math.log2(self.block) * _LEVELS_PER_DOUBLING) << _LEVEL_SHIFT

    def _entries(
        self, sets: DataFrame, levels: DataFrame, num_counters: int
    ) -> DataFrame:
        """Return one row per prefix token. Spark interprets lambdas for every token, so they are kept minimal."""

        def build_xor_bitmap(hashes: Column) -> Column:
            return F.aggregate(
                hashes,
                F.lit(0).cast("long"),
                lambda acc, token_hash: acc.bitwiseXOR(token_bitmask(token_hash)),
            )

        def get_rank(token_hash: Column) -> Column:
            # Ranks are never null. Marking them non-nullable lets Spark sort them as primitives instead of objects.
            return F.coalesce(
                F.get(levels.scalar(), token_hash.bitwiseAND(num_counters - 1))
                + token_hash,
                F.lit(0),
            )

        ranks = F.transform("hashes", get_rank)
        negative_hashes = F.filter("hashes", lambda token_hash: token_hash < 0)
        sketches = sets.withColumns(
            {
                "ranks": ranks,
                "both": build_xor_bitmap(F.col("hashes")),
                "bits0": build_xor_bitmap(negative_hashes),
            }
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        max_unmatched = F.floor(
            F.col("size") * (denominator - numerator) / denominator
        ).cast("int")
        prefixes = sketches.withColumn(
            "prefix", F.slice(F.sort_array("ranks"), 1, max_unmatched + 1)
        )
        return prefixes.select(
            "*", F.posexplode_outer("prefix").alias("position", "token")
        ).select(
            "item",
            "size",
            (F.col("size") - F.col("position")).alias("rest"),
            "bits0",
            F.col("both").bitwiseXOR(F.col("bits0")).alias("bits1"),
            "token",
            F.coalesce(F.get("prefix", F.col("position") - 1), F.lit(-1)).alias(
                "previous"
            ),
        )


class ArrowPrefixFilter(PrefixFilter):
    """Prefix filter built on Arrow batches. Entries are packed into one row per batch and shard for the shuffle."""

    def hashed(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.words_per_token

        @F.arrow_udf("binary")
        def hash_tokens(column: pa.Array) -> pa.Array:
            tokens, offsets = split_words(column)
            word_counts = np.diff(offsets)
            text_idx, start = expand_counts(
                np.maximum(word_counts - shingle_words + 1, 1)
            )
            if shingle_words > 1:
                tokens = join_word_spans(
                    tokens,
                    offsets[text_idx] + start,
                    np.minimum(word_counts[text_idx], shingle_words),
                )
            codes, hashes = factorize_and_hash(tokens)
            hash_by_code = np.empty(len(codes), np.uint32)
            hash_by_code[codes] = hashes
            members = np.sort(text_idx << 32 | codes)
            members = members[run_offsets(members)[:-1]]
            bounds = np.searchsorted(members, np.arange(len(column) + 1) << 32)
            return to_binary_array(hash_by_code[members & 0xFFFFFFFF], 4 * bounds)

        packed = texts.withColumn(
            "hashes", hash_tokens(F.col("text").cast("binary"))
        ).drop("text")
        return packed.withColumn("size", F.floor(F.length("hashes") / 4))

    def hopeful(self, sets: DataFrame, total_tokens: int) -> DataFrame:
        spark = sets.sparkSession
        threshold = self.threshold
        min_hot_rank = self._first_crowded()
        levels = spark.sparkContext.broadcast(
            _frequency_level_array(sets, self._counters(total_tokens))
        )
        estimated_entries = int(total_tokens * (1 - self.threshold)) + sets.count()
        num_shards = estimated_entries // _ENTRIES_PER_SHARD + 4 * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

        def partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _pack_prefix_entries(batch, levels.value, threshold)
                is_hot = entries["token"] >= min_hot_rank
                shard = (entries["token"] + is_hot * entries["item"]) % num_shards
                order = np.argsort(shard)
                bounds = run_offsets(shard[order])
                blocks = to_binary_array(
                    entries[order].view(np.uint8), bounds * _ENTRY_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {"shard": shard[order[bounds[:-1]]], "entries": blocks}
                )

        def filter_shard(shard: pa.Table) -> pa.Table:
            return _filter_candidate_pairs(
                flatten_binary(shard["entries"].combine_chunks())[0].view(_ENTRY_DTYPE),
                threshold,
                min_hot_rank,
            )

        sharded = sets.select("item", "hashes").mapInArrow(
            partition_entries, "shard bigint, entries binary"
        )
        return materialize(
            sharded.groupBy("shard").applyInArrow(
                filter_shard, "item bigint, token bigint, rest bigint"
            )
        )


def token_bitmask(token_hash: Column) -> Column:
    """Return the single-bit mask that a token hash toggles in a 64-bit bitmap word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), token_hash)


def alias_as_other(entries: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except the join keys with `other_`, for the right side of a self-join."""
    return entries.withColumnsRenamed(
        {name: f"other_{name}" for name in entries.columns if name not in join_keys}
    )


def _frequency_level_table(
    sets: DataFrame, num_counters: int, total_tokens: int
) -> DataFrame:
    """Return one row with an array of per-counter offsets. A token's rank is its offset plus its signed hash."""
    spark = sets.sparkSession
    # A task shuffles one row per counter it updates, so it should process many more tokens than there are counters.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_tokens // (_TOKENS_PER_COUNTER * num_counters),
    )
    # Seed each counter with one count so that all have a row. A union after the explode would copy a row per token.
    seed_rows = spark.range(num_counters).select(F.array(F.col("id").cast("int")))
    tokens = (
        sets.select("hashes")
        .coalesce(num_partitions)
        .union(seed_rows)
        .select(F.explode_outer("hashes").alias("hashed"))
    )
    counts = tokens.groupBy(
        F.col("hashed").bitwiseAND(num_counters - 1).alias("counter")
    ).count()
    level = F.least(F.floor(F.log2("count") * _LEVELS_PER_DOUBLING), F.lit(127))
    codes = F.sort_array(F.collect_list(F.col("counter") * 128 + level))
    levels = F.transform(
        codes, lambda code: F.shiftleft(code % 128, _LEVEL_SHIFT) + 2**31
    )
    with setting(spark, _FAST_HASH_MAP_BITS_CONF, "20"):
        return materialize(counts.agg(levels.alias("levels")))


def _frequency_level_array(sets: DataFrame, num_counters: int) -> np.ndarray:
    """Return each counter's frequency level. Counts are pre-aggregated per partition, then summed by page."""
    page_size = min(num_counters, _COUNTERS_PER_PAGE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_binary(batch["hashes"])[0].view(np.uint32) & num_counters - 1,
                minlength=num_counters,
            )
        pages = to_binary_array(
            counts, np.arange(0, num_counters + 1, page_size) * counts.itemsize
        )
        yield pa.record_batch({"page": np.arange(len(pages)), "counts": pages})

    def sum_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(page_size, np.int64)
        for batch in batches:
            counts += (
                flatten_binary(batch["counts"])[0]
                .view(np.int64)
                .reshape(-1, page_size)
                .sum(axis=0)
            )
        yield pa.record_batch({"page": batch["page"][:1], "counts": [counts.tobytes()]})

    schema = "page bigint, counts binary"
    pages = (
        sets.select("hashes")
        .mapInArrow(count_partition, schema)
        .groupBy("page")
        .applyInArrow(sum_page_counts, schema)
    )
    totals = np.ones((num_counters // page_size, page_size), np.int64)
    for page, counts in pages.collect():
        totals[page] += np.frombuffer(counts, np.int64)
    return (np.log2(totals.ravel()) * _LEVELS_PER_DOUBLING).astype(np.uint8)


def _pack_prefix_entries(
    sets: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a structured array with one entry per token in each set's prefix."""
    data, offsets = flatten_binary(sets["hashes"])
    hashes = data.view(np.uint32)
    starts = offsets[:-1] // 4
    sizes = np.diff(offsets) // 4
    # Pack the set index into the bits above the rank, so that one sort orders every set.
    rank_bits = _LEVEL_SHIFT + 8
    ranks = levels[hashes & len(levels) - 1].astype(np.int64) << _LEVEL_SHIFT | hashes
    ranks = np.sort(np.repeat(np.arange(len(sizes)) << rank_bits, sizes) | ranks)

    numerator, denominator = threshold.as_integer_ratio()
    set_idx, position = expand_counts(
        sizes * (denominator - numerator) // denominator + 1
    )
    entries = np.empty(len(set_idx), _ENTRY_DTYPE)
    entries["token"] = ranks[starts[set_idx] + position] % (1 << rank_bits)
    entries["item"] = sets["item"].to_numpy()[set_idx]
    entries["size"], entries["rest"] = sizes[set_idx], sizes[set_idx] - position
    for word in (0, 1):
        bitmasks = (hashes >> 31 == word).astype(np.uint64) << (hashes & 63)
        entries[f"bits{word}"] = np.bitwise_xor.reduceat(bitmasks, starts)[set_idx]
    return entries


def _filter_candidate_pairs(
    entries: np.ndarray, threshold: Fraction, min_hot_rank: int
) -> pa.Table:
    """Return the entries that have a hot token or belong to a candidate pair.

    Each entry is compared with the following entries of its token in size order, up to the length filter's bound.
    """
    entries = entries[np.lexsort((entries["size"], entries["token"]))]
    token, item, size, suffix_len = (
        entries[name].astype(np.int64) for name in ("token", "item", "size", "rest")
    )
    bitmaps = entries["bits0"].copy(), entries["bits1"].copy()
    numerator, denominator = threshold.as_integer_ratio()
    bucket = expand_counts(np.diff(run_offsets(token)))[0] << 32
    ends = np.searchsorted(
        bucket | size,
        bucket | np.minimum(size * denominator // numerator, 2**31),
        "right",
    )

    is_candidate = token >= min_hot_rank
    rows, offset = np.flatnonzero(~is_candidate), 1
    while (rows := rows[rows + offset < ends[rows]]).size:
        other_rows = rows + offset
        size_sum = size[rows] + size[other_rows]
        bit_diffs = sum(
            np.bitwise_count(bits[rows] ^ bits[other_rows]).astype(np.int64)
            for bits in bitmaps
        )
        bitmap_matches = np.flatnonzero(
            bit_diffs * (denominator + numerator)
            <= size_sum * (denominator - numerator)
        )
        a = rows[bitmap_matches]
        b = other_rows[bitmap_matches]
        viable = (
            np.minimum(suffix_len[a], suffix_len[b]) * (denominator + numerator)
            >= size_sum[bitmap_matches] * numerator
        ) & (item[a] != item[b])
        is_candidate[a[viable]] = is_candidate[b[viable]] = True
        offset += 1
    return pa.table(
        {
            "item": item[is_candidate],
            "token": token[is_candidate],
            "rest": suffix_len[is_candidate],
        }
    )
