"""Test top-k search against brute-force scoring of every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickspark.llm.pivot_search import PivotIndex
from tests.support import create_df, rows


def table(spark, vectors):
    vectors_df = create_df(
        spark, "vec_id long, embedding array<double>", vectors
    ).coalesce(3)
    return vectors_df.withColumns(
        {name: F.lit("own") for name in ("id", "vector", "pivot", "score", "rank")}
    )


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def generate_clustered_vectors(num_vectors):
    rng = np.random.default_rng(3)
    return np.tile(1000 * np.eye(8), (num_vectors // 8, 1)) + rng.integers(
        -30, 30, (num_vectors, 8)
    )


def test_matches_brute_force_with_clusters_noise_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(4)
    noise = rng.integers(-3, 4, (300, 8)) * rng.choice([1, 1, 1, 400], (300, 1))
    vectors = list(
        enumerate(
            rng.permutation(
                [
                    *generate_clustered_vectors(400),
                    *noise,
                    *[[900.0] * 8] * 350,
                    [0] * 8,
                ]
            ).tolist()
        )
    )
    queries = [*vectors[::20], (-1, [0.0] * 8)]
    index = PivotIndex.build(table(spark, vectors), pivot_sample=200, rows_per_page=300)
    result = index.search(table(spark, queries), 5, queries_per_block=16)
    assert rows(result) == sorted(brute_force_top_k(vectors, queries, 5))


def test_score_bounds_prune_pages_of_other_clusters(spark, monkeypatch):
    original_scan, scan_counts = PivotIndex._scan, []
    monkeypatch.setattr(
        PivotIndex,
        "_scan",
        lambda *args, **kwargs: scan_counts.append(args[1].count())
        or original_scan(*args, **kwargs),
    )
    vectors = list(enumerate(generate_clustered_vectors(1600).tolist()))
    result = PivotIndex.build(table(spark, vectors), rows_per_page=50).search(
        table(spark, vectors[::41]), 3
    )
    assert rows(result) == sorted(brute_force_top_k(vectors, vectors[::41], 3))
    assert sum(scan_counts) <= 40 * 32 / 4


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [5.0, 5.0]),
        (4, [5.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [-float("inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows)
    assert rows(PivotIndex.build(vectors_df).search(vectors_df, 5)) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_results_for_empty_input_or_self_match(spark, vectors, queries):
    assert (
        rows(PivotIndex.build(table(spark, vectors)).search(table(spark, queries), 5))
        == []
    )
