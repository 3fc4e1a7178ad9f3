"""Synthetic documents for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Covers null and empty values, whitespace variants, non-Latin scripts, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Ünïcödé İstanbul ΟΔΟΣ straße ǅ e\u0301 ﬁn 日本語のテキスト 😀👍🏽",
    "no\u00a0break \u00a0 em\u2003 \u2003space\u3000 next\u0085 line\u2028 \x1c nul\0l \ufffd ▁mark",
    "  two  spaces\n\n\nthree feeds.\r\n\ttab, can't; it's 3.14!? IT'S ",
    "a <|endoftext|> b\n\n<|endoftext|>  <|startoftext|>c<s></s><unk> <0x41>",
    "a" * 3000,
    " ".join(f"long{i % 7001}" for i in range(20_000)),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "stamp",
    "id",
    "findings",
    "Findings_",
    "lane",
    "count",
    "start",
    "line",
    "item",
    "odd.name",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create documents in three partitions with conflicting column names. IDs start at 0 unless `ids` is given."""
    records = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    docs = create_df(spark, "doc_id long, text string", records).coalesce(3)
    return docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(collected_rows: list) -> None:
    assert {
        row[name] for row in collected_rows for name in CONFLICTING_COLUMN_NAMES
    } == {"own"}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_zipf_words(
    rng: random.Random, num_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_zipf_words(
            rng, rng.randrange(2)
        )
    return words
