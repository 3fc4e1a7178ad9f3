"""Tests for the FM-index and substring deduplication against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickspark.llm.batches import lengths_to_offsets
from clickspark.llm.fm_index import FMIndex
from clickspark.llm.substring_dedup import dedupe_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_zipf_words,
    words_of,
)
from tests.support import rows


def passages(min_symbol):
    return st.lists(
        st.lists(st.integers(min_symbol, 3), min_size=1, max_size=25),
        min_size=1,
        max_size=8,
    )


@settings(deadline=None, max_examples=300)
@given(passages(0), passages(-1), st.integers(1, 5))
def test_matching_statistics_and_earliest_windows(corpus, patterns, window):
    corpus = [*corpus, [0], [1], [2], [3]]
    first_offsets = {}
    for base_offset, passage in zip(lengths_to_offsets(list(map(len, corpus))), corpus):
        for start in range(len(passage)):
            for end in range(start, len(passage) + 1):
                first_offsets.setdefault(tuple(passage[start:end]), base_offset + start)

    index = FMIndex(
        np.concatenate(corpus), lengths_to_offsets(list(map(len, corpus))), window
    )
    lengths, matches = index.matching_statistics(
        np.concatenate(patterns), lengths_to_offsets(list(map(len, patterns)))
    )
    suffixes = [
        tuple(pattern[start:]) for pattern in patterns for start in range(len(pattern))
    ]
    assert lengths.tolist() == [
        max(n for n in range(len(suffix) + 1) if suffix[:n] in first_offsets)
        for suffix in suffixes
    ]
    expected_offsets = [
        first_offsets[suffix[:window]]
        for suffix, length in zip(suffixes, lengths)
        if length >= window
    ]
    assert (
        index.earliest_window(matches[lengths >= window]).tolist() == expected_offsets
    )


def brute_force_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        starts, ends = (
            [pos for pos in sorted(removed) if pos + step not in removed]
            for step in (-1, 1)
        )
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), [
            (start, end + 1) for start, end in zip(starts, ends)
        ], kept_text


@pytest.mark.parametrize(
    ("window", "words_per_shard"), [(20, 500_000), (20, 800), (3, 2000), (1, 5000)]
)
def test_substring_dedup_matches_brute_force(spark, window, words_per_shard):
    rng = random.Random(2)
    shared_passages = [
        generate_zipf_words(rng, length) for length in (19, 20, 21, 60, 200)
    ]
    texts = [
        rng.choice([" ", "\n", "\t "]).join(
            generate_zipf_words(rng, rng.randrange(30))
            + make_near_duplicate(rng, rng.choice(shared_passages), i % 3)
        )
        for i in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        "la " * 100,
        "do re mi " * 30,
        " ".join(shared_passages[3] * 2),
    ]
    deduped_df = dedupe_substrings(documents(spark, texts), window, words_per_shard)
    actual = rows(
        deduped_df, "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
    )
    assert actual == list(brute_force_substring_dedup(texts, window))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    deduped_df = dedupe_substrings(
        documents(spark, ["a b c d", "a b c", "a b c"], [None, 7, 7]), window=3
    )
    assert rows(deduped_df, "doc_id", "kept_text") == [
        (None, "d"),
        (7, "a b c"),
        (7, "a b c"),
    ]
    assert_conflicting_columns_preserved(deduped_df.collect())


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert rows(dedupe_substrings(documents(spark, texts)), "n_words", "kept_text") == [
        (0, "")
    ] * len(texts)
