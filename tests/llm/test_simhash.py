"""Tests for SimHash fingerprints and Hamming edges against a brute-force all-pairs reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickspark.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_zipf_words,
    words_of,
)
from tests.support import create_df, rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def label_connected_components(num_nodes, edges):
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return [labels[node] for node in range(num_nodes)]


@pytest.mark.parametrize(("distance", "bucket_size"), [(4, 1024), (4, 100), (2, 20)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(5)
    fingerprints = set()
    for cluster_size in (300, 40, *[2] * 300):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randrange(1, 6)) for _ in range(cluster_size)
        )
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints = sorted(fingerprints)
    df = create_df(spark, "fingerprint long", [(bits,) for bits in fingerprints * 2])
    edges = [
        (fingerprints.index(a), fingerprints.index(b))
        for a, b in rows(build_hamming_edges(df, distance, bucket_size))
    ]
    assert label_connected_components(
        len(fingerprints), edges
    ) == label_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )


def test_fingerprints_groups_and_deduplicated_rows_match_reference(spark):
    rng = random.Random(6)
    originals = [
        generate_zipf_words(rng, length) for length in (1, 3, 4, 5, 300, 300, 900)
    ]
    texts = [
        " ".join(make_near_duplicate(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(90)
    ]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS]
    fingerprints = list(map(simhash, texts))
    groups = label_connected_components(
        len(texts), find_pairs_within_distance(fingerprints, 4)
    )
    docs = documents(spark, texts)
    assert rows(near_duplicate_groups(docs)) == list(
        zip(range(len(texts)), fingerprints, groups)
    )
    deduped_rows = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(set(groups))
    assert_conflicting_columns_preserved(deduped_rows)


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = documents(spark, ["same", "same", "same", "other"], [None, 7, 7, None])
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (None, 7),
        (7, 7),
        (7, 7),
    ]
    assert rows(drop_near_duplicates(docs), "doc_id", "text") == [
        (None, "other"),
        (7, "same"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
