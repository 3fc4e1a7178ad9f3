"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickspark.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import rows


@pytest.mark.parametrize(
    "digest", [sha256, F.length], ids=["strong digest", "colliding digest"]
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    texts = ["hot", "HOT", "not"] * 400 + [
        "École",
        "école",
        "ÉCOLE",
        "a b",
        "a  b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )
    assert (
        rows(
            find_exact_duplicates(documents(spark, texts), digest=digest).drop("digest")
        )
        == expected
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    result = find_exact_duplicates(
        documents(spark, ["A", "a", "a", "b"], [None, 7, 7, None])
    )
    digest_a, digest_b = (hashlib.sha256(text).digest() for text in (b"a", b"b"))
    assert rows(result) == [
        (None, None, 1, False, digest_b),
        (None, 7, 3, False, digest_a),
        (7, 7, 3, True, digest_a),
        (7, 7, 3, True, digest_a),
    ]


def test_handles_empty_input(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
