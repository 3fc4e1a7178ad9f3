"""Tests for connected components, graph propagation and set similarity against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest

from clickspark.operators import similarity
from clickspark.operators.components import connected_components
from clickspark.operators.propagation import shortest_path_lengths, compute_pagerank
from clickspark.operators.similarity import most_similar
from clickspark.workspace import get_shared_folder
from tests.support import assert_same_rows, create_df, rows


def test_connected_components_span_multiple_chunks(spark):
    chain = [(n, n + 1) for n in range(600)]
    hub = [(-(2**63), 2**63 - 1 - n) for n in range(300)]
    ring = [(1000 + n, 1000 + (7 * n + 1) % 9) for n in range(9)]
    edges_df = create_df(
        spark, "a long, b long", chain + hub + ring + ring + [(-5, -5)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(edges_df, edges_per_chunk=40)):
        nodes_by_component[component].append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, hub, ring, [(-5, -5)])
    ]
    assert sorted(nodes_by_component.values()) == sorted(expected)


@pytest.mark.parametrize("max_links_per_shard", [4, 1000])
def test_pagerank_matches_linear_system_solution(spark, max_links_per_shard):
    # Node 0 is a hub, nodes 1 and 2 form a rank sink, and nodes 6 and above are dangling.
    edges = [(0, n, 1 / 11) for n in range(1, 12)]
    edges += [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (3, 0, 0.75),
        (3, 4, 0.25),
        (4, 0, 1.0),
        (5, 3, 1.0),
    ]
    transition_matrix = np.zeros((12, 12))
    for source, target, weight in edges:
        transition_matrix[target, source] = weight
    solution = np.linalg.solve(np.eye(12) - 0.85 * transition_matrix, np.ones(12))
    edges_df = create_df(spark, "source long, target long, weight double", edges)
    ranks_df = compute_pagerank(edges_df, 0.85, 1e-9, max_links_per_shard)
    assert_same_rows(
        ranks_df.collect(), enumerate((solution / solution.sum()).tolist())
    )


@pytest.mark.parametrize("length", [10, 23])
def test_shortest_paths_are_directed_and_have_no_depth_limit(spark, length):
    edges = [(str(n), str(n + 1)) for n in range(length)] + [
        (str(length), "0"),
        ("outside", "0"),
    ]
    nodes_df = create_df(
        spark, "node string", [(str(n),) for n in range(length + 1)] + [("outside",)]
    )
    depths_df = shortest_path_lengths(
        create_df(spark, "source string, target string", edges), nodes_df, "0"
    )
    assert dict(rows(depths_df)) == {str(n): n for n in range(length + 1)} | {
        "outside": None
    }


def brute_force_neighbours(memberships, top_k, min_shared):
    sets = defaultdict(set)
    for item, member in memberships:
        sets[item].add(member)
    for item, left in sets.items():
        scored = [
            (-len(left & right) / len(left | right), other, len(left & right))
            for other, right in sets.items()
        ]
        nearest = sorted(
            row for row in scored if row[1] != item and row[2] >= min_shared
        )[:top_k]
        yield from (
            (item, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize(
    ("wide_above", "min_shared"),
    [(1000, 2), (75, 2), (20, 2), (20, 1), (20, 3), (2, 2)],
)
def test_most_similar_is_exact_for_any_degree_threshold(spark, wide_above, min_shared):
    rng = random.Random(5)
    degrees = [80, 70, 50, 30] + [rng.randrange(1, 7) for _ in range(120)]
    baskets = {
        2**60 - member: rng.sample(range(80), degree)
        for member, degree in enumerate(degrees)
    }
    memberships = [
        (item, member) for member, items in baskets.items() for item in items
    ]
    result_df = most_similar(
        create_df(spark, "item long, member long", memberships * 2),
        5,
        min_shared,
        wide_above,
    )
    assert_same_rows(
        result_df.collect(), brute_force_neighbours(memberships, 5, min_shared)
    )


def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark):
    # Enumerating all item pairs would produce five billion rows.
    memberships_df = spark.range(300_000).selectExpr(
        "id div 3 AS item", "id % 3 AS member"
    )
    result_df = most_similar(memberships_df, places=2)
    expected = [(1, 0, 3, 99_999), (1, 1, 3, 1), (2, 1, 3, 99_998), (2, 2, 3, 2)]
    assert rows(result_df.groupBy("place", "other", "shared").count()) == expected


@pytest.mark.parametrize("wide_members", [40, 100])
def test_candidate_count_scales_linearly_with_items_despite_high_degree_members(
    spark, monkeypatch, wide_members
):
    original_fn = similarity._meet_masks
    candidate_counts = defaultdict(int)

    def count_candidates(*args):
        candidate_counts[num_items] += original_fn(*args).count()
        return original_fn(*args)

    monkeypatch.setattr(similarity, "_meet_masks", count_candidates)
    rng = random.Random(6)
    for num_items in (1500, 375):
        degrees = [num_items // 2] * wide_members + [
            rng.randrange(1, 6) for _ in range(num_items)
        ]
        baskets = (rng.sample(range(num_items), degree) for degree in degrees)
        memberships = [
            (item, member) for member, basket in enumerate(baskets) for item in basket
        ]
        result_df = most_similar(
            create_df(spark, "item long, member long", memberships), 5, wide_above=100
        )
    assert_same_rows(result_df.collect(), brute_force_neighbours(memberships, 5, 2))
    assert (
        candidate_counts[1500] < 8 * candidate_counts[375]
        and candidate_counts[1500] < 1500**2 / 8
    )


def test_long_iteration_retains_only_latest_checkpoint(spark):
    initial_count = get_shared_folder(spark).count("*")
    edges_df = create_df(
        spark, "source string, target string", [(str(n), str(n + 1)) for n in range(35)]
    )
    shortest_path_lengths(
        edges_df, create_df(spark, "node string", [(str(n),) for n in range(36)]), "0"
    )
    assert get_shared_folder(spark).count("*") - initial_count <= 2
