"""Exact top-k nearest neighbours of sets by Jaccard similarity, robust to high-frequency members.

A member that appears in n items generates n^2 pairs, so a self-join counts overlaps only for low-frequency (narrow)
members. High-frequency (wide) members are encoded in a bitmask per item, and their overlap is a bitwise AND.
Pairs that share only wide members are searched for only where they could still enter an item's top k.

If the sets consist mostly of randomly distributed wide members, those pairs cannot be pruned up front.
Their masks are then still compared inside a join, in quadratic time, but few pairs are emitted as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.operators.rows import join_totals, top_per_group
from clickspark.operators.skew import SALT_COLUMN, HotKeys, join_salted
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

WIDE_ABOVE = 256

# A wide member must also generate more than 1/N of all pairs, so a mask never needs more than N bits.
_PARTS_OF_ALL_PAIRS = 2048
_BITS_PER_WORD = 62
_FIRST_ROUND = 128
_ROUND_GROWTH = 6
_ROUNDING = 1e-9


def most_similar(
    memberships: DataFrame,
    places: int,
    min_shared: int = 2,
    wide_above: int = WIDE_ABOVE,
) -> DataFrame:
    """Given (item, member) rows, find the `other` items whose member sets are most similar to each `item`'s.

    Returns the top `places` matches with `place` (rank), `shared` (overlap) and `similarity`. Ties are broken by
    ascending `other`. Results are exact, and `wide_above` affects only performance.
    """
    memberships = materialize(memberships.select("item", "member").distinct())
    frequencies, metrics = materialize_with_metrics(
        memberships.groupBy("member").agg(F.count("*").alias("items")),
        pairs=F.sum(F.col("items") ** 2),
    )
    is_wide = F.col("items") > max(
        wide_above, ((metrics["pairs"] or 0) / _PARTS_OF_ALL_PAIRS) ** 0.5
    )
    wide_members = [
        row.member
        for row in frequencies.filter(is_wide)
        .orderBy(F.desc("items"), "member")
        .take(_PARTS_OF_ALL_PAIRS)
    ]
    masks = _MaskExpressions(len(wide_members) // _BITS_PER_WORD + 1)
    bit = (
        F.array_position(F.lit(wide_members), F.col("member")) - 1
        if wide_members
        else F.lit(-1)
    )
    items = materialize(
        memberships.groupBy("item").agg(
            F.count("*").alias("size"), masks.gather(bit).alias("mask")
        )
    )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        ranked = top_per_group(
            pairs, ["item"], [F.desc("similarity"), F.asc("other")], places
        )
        return ranked.select("item", "place", "other", "shared", "similarity")

    salt_counts = frequencies.filter(~is_wide).select(
        "member", F.ceil(F.col("items") / wide_above).alias("parts")
    )
    overlaps = _count_overlaps(
        join_totals(
            memberships.filter(~F.col("member").isin(wide_members)),
            salt_counts,
            ["member"],
        )
    )
    candidate_pairs = overlaps.filter(F.col("shared") + len(wide_members) >= min_shared)
    enriched_pairs = candidate_pairs.join(_rename_as_other(items), "other").join(
        items, "item"
    )
    join_matches = select_top_k(
        _symmetrize_pairs(
            _score_pairs(enriched_pairs, F.col("shared") + masks.shared(), min_shared)
        )
    )
    if len(wide_members) < min_shared:
        return join_matches

    join_matches = materialize(join_matches)
    thresholds = join_matches.filter(F.col("place") == places).select(
        "item", F.col("similarity").alias("floor")
    )
    eligible = items.filter(masks.members("mask") >= min_shared)
    query_items = eligible.join(thresholds, "item", "left").fillna({"floor": 0})
    query_items = query_items.filter(
        masks.members("mask") / F.col("size") >= F.col("floor")
    )
    # Fetch one extra match because an item may appear among the top matches for its own mask.
    top_by_mask = _top_matches_by_mask(
        query_items, eligible, masks, places + 1, min_shared
    )
    mask_matches = join_salted(
        query_items, top_by_mask, ["mask", "size"], ["item"]
    ).filter(F.col("item") != F.col("other"))
    # If both methods find a pair, take the max: only the self-join's count includes the narrow members.
    pairs = join_matches.unionByName(mask_matches, allowMissingColumns=True).groupBy(
        "item", "other"
    )
    return select_top_k(
        pairs.agg(
            F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
        )
    )


@dataclass(frozen=True)
class _MaskExpressions:
    """Column expressions over the bitmask arrays `mask` and `other_mask`. Bit 0 is the most frequent member."""

    words: int

    def gather(self, bit: Column) -> Column:
        flag = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit % _BITS_PER_WORD).cast("int")
        )
        word_flags = (
            F.when(F.floor(bit / _BITS_PER_WORD) == word, flag).otherwise(0)
            for word in range(self.words)
        )
        return F.array(*map(F.bit_or, word_flags))

    def members(self, name: str) -> Column:
        return sum(F.bit_count(F.col(name)[word]) for word in range(self.words))

    def shared(self, from_bit: Column | None = None) -> Column:
        """Count the bits set in both masks, optionally only those at or above `from_bit`."""
        counts = []
        for word in range(self.words):
            common_bits = F.col("mask")[word].bitwiseAND(F.col("other_mask")[word])
            if from_bit is not None:
                shift = F.least(
                    F.greatest(from_bit - word * _BITS_PER_WORD, F.lit(0)),
                    F.lit(_BITS_PER_WORD),
                )
                common_bits = F.call_function("shiftright", common_bits, shift)
            counts.append(F.bit_count(common_bits))
        return sum(counts)

    def join_bits(self, name: str, min_overlap: Column) -> Column:
        """Explode a mask's set bits into join keys, using prefix filtering.

        Skips the lowest `min_overlap - 1` set bits (the most frequent members), as none of them can be
        the highest shared bit of a pair with that much overlap.
        """

        def is_set(bit: Column) -> Column:
            return (
                F.bit_get(
                    F.get(name, (bit / _BITS_PER_WORD).cast("int")),
                    bit % _BITS_PER_WORD,
                )
                == 1
            )

        num_bits = self.words * _BITS_PER_WORD
        return F.explode(
            F.slice(
                F.filter(F.sequence(F.lit(0), F.lit(num_bits - 1)), is_set),
                min_overlap.cast("int"),
                num_bits,
            )
        )


def _top_matches_by_mask(
    query_items: DataFrame,
    items: DataFrame,
    masks: _MaskExpressions,
    places: int,
    min_shared: int,
) -> DataFrame:
    """Find the top matches for each (`mask`, `size`) in `query_items`, counting only wide-member overlap.

    Among candidates with the same mask, only the smallest sets can make the top k. Candidates are compared in
    pseudo-random batches of increasing size, and each round raises the similarity thresholds that prune the next.
    """
    group_keys = ["mask", "size"]
    smallest_sets = top_per_group(
        _rename_as_other(items),
        ["other_mask"],
        [F.asc("other_size"), F.asc("other")],
        places,
    )
    others, metrics = materialize_with_metrics(
        smallest_sets.drop("place"), others=F.count("*")
    )
    queries = materialize(
        query_items.groupBy(*group_keys).agg(F.min("floor").alias("floor"))
    )
    bucket = F.pmod(F.xxhash64("other"), F.lit(metrics["others"] or 1))
    prev_results, start, end = [], 0, _FIRST_ROUND
    while True:
        matches = _meet_masks(
            queries, others.filter(bucket.between(start, end - 1)), masks, min_shared
        )
        for prev_result in prev_results:
            matches = matches.unionByName(prev_result.drop("place"))
        ranked = materialize(
            top_per_group(
                matches, group_keys, [F.desc("similarity"), F.asc("other")], places
            )
        )
        release_materialized(*prev_results)
        if end >= metrics["others"]:
            release_materialized(others, queries)
            return ranked
        thresholds = ranked.filter(F.col("place") == places).select(
            *group_keys, "similarity"
        )
        prev_queries = queries
        queries = materialize(
            queries.union(thresholds)
            .groupBy(*group_keys)
            .agg(F.max("floor").alias("floor"))
        )
        release_materialized(prev_queries)
        prev_results = [ranked]
        start = end
        end = end * _ROUND_GROWTH


def _meet_masks(
    seekers: DataFrame, others: DataFrame, masks: _MaskExpressions, min_shared: int
) -> DataFrame:
    """Join the query masks in `seekers` to `others`, keeping pairs that reach the similarity threshold `floor`.

    Pairs are deduplicated by keeping only the match on their highest shared bit.
    """
    min_overlap = F.greatest(
        F.ceil(F.col("floor") * F.col("size") - _ROUNDING), F.lit(min_shared)
    )
    probes = seekers.withColumn("bit", masks.join_bits("mask", min_overlap))
    targets = others.withColumn("bit", masks.join_bits("other_mask", F.lit(min_shared)))
    hot_keys = HotKeys.of(probes, ["bit"])
    joined = _join_without_coalescing(
        hot_keys.in_one_lane(probes, "mask"),
        hot_keys.in_every_lane(targets),
        ["bit", SALT_COLUMN],
    )
    scored = _score_pairs(joined, masks.shared(), min_shared).filter(
        F.col("similarity") >= F.col("floor")
    )
    return scored.filter(masks.shared(F.col("bit")) == 1).select(
        "mask", "size", "other", "shared", "similarity"
    )


def _score_pairs(pairs: DataFrame, shared: Column, min_shared: int) -> DataFrame:
    similarity = shared / (F.col("size") + F.col("other_size") - shared)
    return pairs.filter(shared >= min_shared).withColumns(
        {"shared": shared.cast("long"), "similarity": similarity}
    )


def _count_overlaps(memberships: DataFrame) -> DataFrame:
    """Count shared members per item pair with a self-join, salting each member into `parts` buckets."""
    salted = memberships.select(
        "member", F.pmod(F.xxhash64("item"), "parts").alias("part"), "item"
    )
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    replicated = memberships.select(
        "member", salts.alias("part"), F.col("item").alias("other")
    )
    pairs = _join_without_coalescing(salted, replicated, ["member", "part"])
    return (
        pairs.filter(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _join_without_coalescing(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Sort-merge join with a fixed partition count so that AQE does not coalesce small input partitions."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )


def _rename_as_other(items: DataFrame) -> DataFrame:
    return items.withColumnsRenamed(
        {"item": "other", "size": "other_size", "mask": "other_mask"}
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), swapped)), "shared", "similarity"
    )
