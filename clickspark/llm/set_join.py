"""An exact set-similarity self-join (PPJoin: Xiao et al., 2008).

With tokens globally ordered by ascending frequency, two sets can only reach a Jaccard threshold if

- their prefixes share a token (prefix filter),
- enough tokens follow that token in both sets (positional filter),
- their sizes are close (length filter), and
- their parity bitmaps differ in few bits, since each unshared token flips one bit (Sandes et al., 2020).

A prefilter first discards prefix entries that cannot pass these filters with any other entry. This module builds
candidate pairs from the rest and verifies them on the actual tokens. Token order affects only performance, not
the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.set_screens import PrefixFilter, alias_as_other, token_bitmask
from clickspark.operators.rows import compute_once
from clickspark.operators.skew import HotKeys, join_salted
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    setting,
)

_ROUND_GROWTH = 16
# Bitmap width in 64-bit words. Few sets pass the prefilter, so wide bitmaps are affordable.
_BITMAP_WORDS = 8
# Parquet writes hashes several times faster as plain repeated values than as dictionary-encoded nested lists.
_FLAT_LISTS = "spark.sql.parquet.writeLegacyFormat"
_DICTIONARIES = "parquet.enable.dictionary"


def drop_similar_sets(
    texts: DataFrame,
    attach_text: Callable[[DataFrame], DataFrame],
    screen: PrefixFilter,
) -> DataFrame:
    """Return a materialized DataFrame with the `place` of each set that is not similar to any earlier set.

    Earlier sets count as matches even if they are themselves dropped.

    `texts` must have a unique, sortable `place` column and a `text` column. It is scanned once; `attach_text` must
    add `text` back to the few rows that need verification.
    """
    sets_with_ids = screen.hashed(texts).withColumn(
        "item", F.monotonically_increasing_id()
    )
    with setting(texts.sparkSession, _FLAT_LISTS, "true"), setting(
        texts.sparkSession, _DICTIONARIES, "false"
    ):
        sets, set_metrics = materialize_with_metrics(
            sets_with_ids, tokens=F.sum("size")
        )
    candidates = screen.hopeful(sets, set_metrics["tokens"] or 0)
    positions = sets.select("item", "place")
    candidate_texts = materialize(
        attach_text(positions.join(candidates.select("item").distinct(), "item"))
    )
    postings, posting_metrics = materialize_with_metrics(
        _queue(candidates, candidate_texts, screen), crowd=F.max("count")
    )
    release_materialized(candidates)

    # One match is enough to drop a set, so probe each prefix token's posting list in growing batches: the earliest
    # entry, then 15 more, then 240, until a match is found or the list is exhausted. Near duplicates then need only
    # a few comparisons each instead of an all-pairs comparison.
    matches_by_round = [sets.select("item").limit(0)]
    pending = postings.filter(F.col("turn") > 0)
    start = 0
    end = 1
    while start < (posting_metrics["crowd"] or 0):
        pairs = materialize(
            _find_candidate_pairs(pending, postings, start, end, screen)
        )
        matches_by_round.append(materialize(_verify(pairs, candidate_texts, screen)))
        unmatched = pending.filter(F.col("count") > end).join(
            matches_by_round[-1], "item", "left_anti"
        )
        previous_pending, (pending, posting_metrics) = (
            pending,
            materialize_with_metrics(unmatched, crowd=F.max("count")),
        )
        release_materialized(pairs, previous_pending)
        start, end = end, end * _ROUND_GROWTH
    unique_positions = materialize(
        positions.join(
            reduce(DataFrame.union, matches_by_round), "item", "left_anti"
        ).select("place")
    )
    release_materialized(sets, candidate_texts, postings, pending, *matches_by_round)
    return unique_positions


def _queue(hopeful: DataFrame, texts: DataFrame, screen: PrefixFilter) -> DataFrame:
    """Build per-token posting lists from the candidate prefix entries in `hopeful`.

    Each entry gets its set's `place`, `size` and bitmap, its token's entry `count`, and a probe order `turn` in
    [0, count). Only the earliest entry has `turn` 0. The other values come from a hash of the item, which avoids
    sorting a token's entries in a single task and means two sets that share many tokens tend to be compared in
    only one round.
    """
    positions = texts.select("item", "place")
    by_token = hopeful.join(positions, "item").groupBy("token")
    token_stats = by_token.agg(
        F.count("*").alias("count"), F.min_by("item", "place").alias("earliest")
    )
    postings = join_salted(
        hopeful, token_stats.filter(F.col("count") > 1), ["token"], ["item"]
    )
    hash_fraction = F.pmod(F.xxhash64("item"), F.lit(1 << 40)) / (1 << 40)
    probe_order = F.when(F.col("item") == F.col("earliest"), 0).otherwise(
        1 + F.floor(hash_fraction * (F.col("count") - 1))
    )

    item_tokens = texts.select(
        "item", F.explode_outer(screen.tokens(F.col("text"))).alias("member")
    )
    token_hash = F.hash("member")
    word_index = F.shiftright(token_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bitmap = (
        F.bit_xor(
            F.when(word_index == w, token_bitmask(token_hash)).otherwise(0)
        ).alias(f"bits{w}")
        for w in range(_BITMAP_WORDS)
    )
    signatures = (
        item_tokens.groupBy("item")
        .agg(F.count("*").alias("size"), *bitmap)
        .join(positions, "item")
    )
    return (
        postings.withColumn("turn", probe_order)
        .drop("earliest")
        .join(signatures, "item")
    )


def _find_candidate_pairs(
    pending: DataFrame, postings: DataFrame, start: int, end: int, screen: PrefixFilter
) -> DataFrame:
    """Pair pending entries with earlier ones whose `turn` is in [start, end), keeping pairs that pass all filters."""
    join_keys = ["token", "block"]
    block_size = screen.block
    blocks = F.sequence(
        F.lit(start // block_size).cast("long"),
        F.floor((F.least("count", F.lit(end)) - 1) / block_size),
    )
    probes = pending.withColumn("block", F.explode(blocks))
    round_postings = postings.filter(F.col("turn").between(start, end - 1)).withColumn(
        "block", F.floor(F.col("turn") / block_size)
    )
    joined = join_salted(
        probes,
        alias_as_other(round_postings, *join_keys),
        join_keys,
        ["item"],
        hot=HotKeys.of(pending, ["token"]),
    )
    candidate_pairs = joined.filter(
        screen.could_match(_BITMAP_WORDS) & (F.col("other_place") < F.col("place"))
    )
    return candidate_pairs.select("item", F.col("other_item").alias("other")).distinct()


def _verify(pairs: DataFrame, texts: DataFrame, screen: PrefixFilter) -> DataFrame:
    """Return each `item` with at least one candidate pair that meets the Jaccard similarity threshold."""
    other_texts = texts.select(
        F.col("item").alias("other"), F.col("text").alias("other_text")
    )
    text_pairs = join_salted(pairs, other_texts, ["other"], ["item"]).join(
        texts, "item"
    )
    token_sets = F.array(
        screen.tokens(F.col("text")), screen.tokens(F.col("other_text"))
    )
    left, right = F.col("sets")[0], F.col("sets")[1]
    intersection_size = F.size(F.array_intersect(left, right)).cast("long")
    numerator, denominator = screen.threshold.as_integer_ratio()
    is_similar = (
        intersection_size * (denominator + numerator)
        >= (F.size(left) + F.size(right)).cast("long") * numerator
    )
    return (
        compute_once(text_pairs, "sets", token_sets)
        .filter(is_similar)
        .select("item")
        .distinct()
    )
