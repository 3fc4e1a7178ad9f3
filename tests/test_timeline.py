"""Tests comparing time-sliced, order-dependent operators to brute force on data with many ties and slice boundaries."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clickspark.functions.times import to_micros
from clickspark.operators import timeline
from clickspark.operators.rows import (
    MAX_PUSHDOWN_VALUES,
    prune_to_incoming,
    deduplicate_within_batches,
)
from tests.support import at, create_df, rows

# (bucket width, split point spacing): many small time buckets, a single bucket, and an oversized bucket that is split.
SLICE_CONFIGS = [
    (timedelta(minutes=1), 10**6),
    (timedelta(days=365), 10**6),
    (timedelta(days=365), 3),
]


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    minutes = (rng.choice([1, 1, 30, 600]) * rng.randrange(12) for _ in range(300))
    times = (
        at(minutes=minute, microseconds=rng.randrange(-1, 2)) for minute in minutes
    )
    return [
        (n, rng.choice("aaabc"), time, rng.choice([None] * 8 + [1, 2, 3]))
        for n, time in enumerate(times)
    ]


@pytest.fixture(scope="module")
def table(spark, points):
    return create_df(spark, "n long, key string, time timestamp, mark long", points)


@pytest.mark.parametrize("slicing", SLICE_CONFIGS)
def test_next_row_matches_brute_force(table, points, slicing):
    def find_next_row(n, key, time):
        return min(
            ((t, m) for m, k, t, _ in points if k == key and (t, m) > (time, n)),
            default=None,
        )

    sliced_df = timeline.with_time_slices(table, ["key"], ["time", "n"], *slicing)
    result_df = timeline.with_next_row(sliced_df, ["key"], ["time", "n"])
    assert rows(result_df, "n", "next") == [
        (n, find_next_row(n, key, time)) for n, key, time, _ in points
    ]


@pytest.mark.parametrize("slicing", SLICE_CONFIGS)
def test_asof_lookup_matches_brute_force(table, points, slicing):
    def find_asof_match(key, time, sign):
        candidates = (
            (sign * to_micros(t - time), mark)
            for _, k, t, mark in points
            if k == key and mark is not None
        )
        return min(
            (candidate for candidate in candidates if candidate[0] >= 0), default=None
        )

    sliced_df = timeline.with_time_slices(table, ["key"], ["time"], *slicing)
    result_df = timeline.with_asof_match(
        sliced_df, ["key"], "time", "mark", "before", "after"
    )
    expected = [
        (n, find_asof_match(key, time, -1), find_asof_match(key, time, 1))
        for n, key, time, _ in points
    ]
    assert rows(result_df, "n", "before", "after") == expected


def test_hot_key_with_identical_timestamps_is_split_into_small_ordered_slices(spark):
    hot_key_df = spark.range(1_000_000).withColumns(
        {"key": F.lit("hot"), "time": F.lit(at())}
    )
    slices_df = (
        timeline.with_time_slices(hot_key_df, ["key"], ["time", "id"])
        .groupBy("slice")
        .agg(F.min("id"), F.max("id"))
    )
    id_ranges = [row[1:] for row in rows(slices_df)]
    assert [min_id for min_id, _ in id_ranges[1:]] == [
        max_id + 1 for _, max_id in id_ranges[:-1]
    ]
    assert max(max_id - min_id for min_id, max_id in id_ranges) < 200_000


@pytest.mark.parametrize("span", [timedelta(minutes=2), timedelta(hours=2)])
def test_trailing_counts_match_brute_force(table, points, span):
    def count_in_window(key, time):
        return sum(k == key and time - span < t <= time for _, k, t, _ in points)

    expected = {
        (key, t, count_in_window(key, t))
        for _, key, time, _ in points
        for t in (time, time + span)
    }
    assert rows(timeline.trailing_counts(table, ["key"], "time", span)) == sorted(
        expected
    )


@pytest.mark.parametrize("gap", [timedelta(minutes=1), timedelta(minutes=30)])
def test_sessionization_matches_brute_force(table, points, gap):
    def continues_session(key, time):
        return any(k == key and time - gap <= t < time for _, k, t, _ in points)

    session_starts = {
        (key, time) for _, key, time, _ in points if not continues_session(key, time)
    }
    expected = [
        (key, sum(k == key and t <= time for k, t in session_starts), time)
        for key, time in session_starts
    ]
    partial_sessions_df = timeline.number_sessions(
        timeline.aggregate_partial_sessions(table, ["key"], "time", gap), ["key"], gap
    )
    assert rows(
        partial_sessions_df.select("key", "session_no", "session_start").distinct()
    ) == sorted(expected)


def test_running_totals_continue_across_slices_with_null_keys(spark):
    input_df = spark.range(50).withColumns(
        {"key": F.lit(None).cast("string"), "slice": F.col("id") % 7}
    )
    totals_df = timeline.with_running_total(
        input_df, ["key"], [F.desc("id")], F.col("id")
    )
    ordered_ids = sorted(range(50), key=lambda n: (n % 7, -n))
    assert rows(totals_df, "id", "running_total") == sorted(
        zip(ordered_ids, accumulate(ordered_ids))
    )


def test_deduplicate_within_batches_reduces_duplicates_and_preserves_all_keys(spark):
    keys_df = spark.range(100_000, numPartitions=2).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("key")
    )
    deduplicated_rows = rows(deduplicate_within_batches(keys_df, ["key"]), "key")
    assert set(deduplicated_rows) == {(None,), (1,), (2,)}
    assert len(deduplicated_rows) <= 30


def test_pruning_preserves_matching_rows(spark):
    stored_df = create_df(spark, "id long", [(None,), (1,), (-5,)])
    assert rows(
        prune_to_incoming(
            stored_df, create_df(spark, "id long", [(None,), (1,), (2,)]), "id"
        )
    ) == [(None,), (1,)]
    assert rows(
        prune_to_incoming(stored_df, spark.range(MAX_PUSHDOWN_VALUES + 1), "id")
    ) == rows(stored_df)
