"""Test line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickspark.llm import set_join
from clickspark.llm.line_dedup import dedupe_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_zipf_words,
    words_of,
)
from tests.support import rows


def brute_force_line_dedup(texts, threshold="0.8", shingle_size=1):
    seen_shingle_sets = []
    for doc_id, text in enumerate(texts):
        retained_lines, num_lines, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            words = words_of(line)
            shingles = {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
            is_duplicate = words and any(
                len(shingles & seen) >= Fraction(threshold) * len(shingles | seen)
                for seen in seen_shingle_sets
            )
            num_lines = num_lines + bool(words)
            num_removed = num_removed + bool(is_duplicate)
            retained_lines += [] if is_duplicate else [line]
            seen_shingle_sets.append(shingles)
        yield doc_id, (
            None if text is None else "\n".join(retained_lines)
        ), num_lines, num_removed


parametrize_vectorized = pytest.mark.parametrize(
    "vectorized", [False, True], ids=["in SQL", "on arrays"]
)


@parametrize_vectorized
@pytest.mark.parametrize(
    ("threshold", "size", "block"), [("0.8", 1, 4096), ("0.5", 1, 8), ("0.8", 5, 4096)]
)
def test_line_dedup_matches_brute_force(spark, threshold, size, block, vectorized):
    rng = random.Random(1)
    originals = [
        generate_zipf_words(rng, rng.choice([1, 2, 4, 5, 9, 10, 30, 90, 400]))
        for _ in range(40)
    ]
    lines = [
        " ".join(
            make_near_duplicate(
                rng, rng.choice(originals), rng.choice([0, 1, 2, 6, 25])
            )
        )
        for _ in range(500)
    ]
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, 500, 5)]
    deduped = dedupe_lines(
        documents(spark, texts), float(threshold), size, vectorized, block=block
    )
    assert rows(deduped, "doc_id", "text", "n_lines", "n_removed_lines") == list(
        brute_force_line_dedup(texts, threshold, size)
    )


@parametrize_vectorized
def test_handles_edge_case_texts_threshold_boundary_and_chained_matches(
    spark, vectorized
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "a b c d",
        "a b c d e",
        "f e\td  c b a\r",
        "a b c",
    ]
    deduped = dedupe_lines(
        documents(spark, texts).withColumnRenamed("line", "n_lines"),
        vectorized=vectorized,
    )
    assert rows(deduped, "doc_id", "text", "n_lines", "n_removed_lines") == list(
        brute_force_line_dedup(texts)
    )
    assert [text for _, text in rows(deduped, "doc_id", "text")[-4:]] == [
        "a b c d",
        "",
        "",
        "a b c",
    ]


@parametrize_vectorized
def test_finds_match_when_only_shared_prefix_token_is_last_and_frequent(
    spark, vectorized
):
    texts = ["a b c d", *(f"a b c d own{i}" for i in range(200))]
    deduped = dedupe_lines(documents(spark, texts), vectorized=vectorized, block=8)
    assert rows(deduped.filter("text <> ''"), "doc_id") == [(0,)]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    deduped = dedupe_lines(
        documents(spark, ["same\nown", "same", "same"], [None, 7, 7])
    )
    assert rows(deduped, "doc_id", "text") == [(None, "own"), (7, "same"), (7, "same")]
    assert_conflicting_columns_preserved(deduped.collect())


@parametrize_vectorized
def test_handles_empty_input(spark, vectorized):
    assert rows(dedupe_lines(documents(spark, []), vectorized=vectorized)) == []


def test_large_near_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    original_verify = set_join._verify
    pair_counts = []
    monkeypatch.setattr(
        set_join,
        "_verify",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    shared_text = " ".join(f"word{i}" for i in range(30))
    deduped = dedupe_lines(
        documents(spark, [f"{shared_text} own{i}" for i in range(6000)])
    )
    assert rows(deduped.filter("text <> ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 2 * 6000


def test_line_pair_passes_candidate_filter_only_on_first_shared_token(
    spark, monkeypatch
):
    original_queue = set_join._queue
    candidate_counts = []
    monkeypatch.setattr(
        set_join,
        "_queue",
        lambda *args: candidate_counts.append(args[0].count()) or original_queue(*args),
    )
    words = [f"word{i}" for i in range(100)]
    deduped = dedupe_lines(
        documents(spark, [" ".join(words), " ".join(reversed(words))])
    )
    assert rows(deduped.filter("text <> ''"), "doc_id") == [(0,)]
    assert candidate_counts == [2]


def test_hash_collisions_cause_no_false_negatives_or_false_positives(spark):
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    words_by_hash = words.groupBy(F.hash("word")).agg(
        F.min("word").alias("one"), F.max("word").alias("two")
    )
    (a, b), (c, d), (e, f), (g, h) = rows(
        words_by_hash.filter("one <> two"), "one", "two"
    )[:4]
    texts = [
        a,
        b,
        f"{c} {d}",
        f"{d} {c}",
        f"{e} {f} {g} {h}",
        f"{e} {f} {g} {h} own",
        f"{e} {g}",
        f"{f} {h}",
    ]
    deduped = dedupe_lines(documents(spark, texts))
    assert rows(deduped, "doc_id", "text", "n_lines", "n_removed_lines") == list(
        brute_force_line_dedup(texts)
    )
