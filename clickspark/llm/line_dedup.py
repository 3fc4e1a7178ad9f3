"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.documents import (
    DEFAULT_FIELDS,
    DOC_KEY,
    DocumentFields,
    join_doc_results,
    let,
    with_struct_fields,
)
from clickspark.llm.set_join import drop_similar_sets
from clickspark.llm.set_screens import ArrowPrefixFilter, PrefixFilter
from clickspark.operators.rows import compute_once
from clickspark.session import configure

MAX_COUNTERS = 1 << 20
# Approximate upper bound on the number of lines each line is compared with per join key.
BLOCK_SIZE = 4096

_INLINE_WHITESPACE = "\t\v\f\r"


def dedupe_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_token: int = 1,
    vectorized: bool = False,
    max_counters: int = MAX_COUNTERS,
    block: int = BLOCK_SIZE,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of at least `threshold` with an earlier line.

    Returns `docs` with the cleaned text, `n_lines` (non-blank lines) and `n_removed_lines`. Lines are split on
    line feeds. Words are split on ASCII whitespace and compared without normalization. A token is a word or a
    shingle of `words_per_token` words; shingles keep tokens selective when the corpus is large relative to its
    vocabulary. Lines are ordered by document, then by line number, and are compared against the original input,
    so a removed line still causes its own later matches to be removed.

    All steps use built-in DataFrame functions unless `vectorized` is set, which runs the join's prefix filter on
    Arrow batches and requires Python on the executors. `vectorized`, `max_counters` and `block` do not affect
    the result.

    Blank lines are always kept, null text stays null, and a document with every line removed is kept with
    empty text. See `documents` for the handling of null ids, duplicate ids and other columns.
    """
    if not 0.0001 <= threshold <= 1 or words_per_token < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a token needs a word"
        )
    configure(docs.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    prefix_filter = (ArrowPrefixFilter if vectorized else PrefixFilter)(
        exact_threshold, words_per_token, max_counters, block
    )
    texts = docs.select(*fields.key(), fields.content().alias("whole"))
    normalized_lines = F.split(_normalize_whitespace(F.col("whole")), "\n")

    def with_line_text(positions: DataFrame) -> DataFrame:
        def lookup_text(lines: Column) -> Column:
            return F.transform(
                "wanted", lambda row: row.withField("text", lines[row["place"]["line"]])
            )

        positions_by_doc = positions.groupBy("place.doc", "place.stamp").agg(
            F.collect_list(F.struct("*")).alias("wanted")
        )
        return (
            texts.join(positions_by_doc, DOC_KEY)
            .select(F.inline_outer(let(normalized_lines, lookup_text)))
            .distinct()
        )

    # Compute the hash once; otherwise Spark would rehash the whole document for each of its lines.
    hashed = compute_once(texts, "stamp", F.col("stamp"))
    # Exact duplicates are combined map-side. Only the first occurrence can be kept, so only it enters the join.
    numbered_lines = hashed.select(
        *DOC_KEY, F.posexplode_outer(normalized_lines).alias("line", "text")
    ).filter(F.trim("text") != "")
    distinct_lines = numbered_lines.groupBy("text").agg(
        F.min(F.struct(*DOC_KEY, "line")).alias("place")
    )
    retained_positions = drop_similar_sets(
        distinct_lines, with_line_text, prefix_filter
    ).select("place.*")
    retained_by_doc = retained_positions.groupBy(*DOC_KEY).agg(
        F.collect_list("line").alias("lines")
    )

    joined, result_column = join_doc_results(docs, retained_by_doc, fields)
    line_numbers = F.coalesce(
        F.col(result_column)["lines"], F.array().cast("array<int>")
    )
    cleaned = let(
        F.split(fields.content(), "\n"),
        lambda lines: _keep_lines(F.col(fields.text), lines, line_numbers),
    )
    return with_struct_fields(joined, cleaned, {"text": fields.text}).drop(
        result_column
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace inline whitespace with spaces. Checking for it first is much cheaper than a no-op replace."""
    normalized, needs_replace = text, F.lit(False)
    for char in _INLINE_WHITESPACE:
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
        needs_replace = needs_replace | text.contains(char)
    return F.when(needs_replace, normalized).otherwise(text)


def _keep_lines(original: Column, lines: Column, line_numbers: Column) -> Column:
    """Rebuild the text from `line_numbers` and all blank lines, and return it in a struct with the line counts."""

    def build_result(blank_indices: Column) -> Column:
        text = F.array_join(
            F.transform(
                F.sort_array(F.concat(line_numbers, blank_indices)),
                lambda i: F.get(lines, i),
            ),
            "\n",
        )
        non_blank_count = (F.size(lines) - F.size(blank_indices)).cast("long")
        return F.struct(
            F.when(original.isNotNull(), text).alias("text"),
            non_blank_count.alias("n_lines"),
            (non_blank_count - F.size(line_numbers)).alias("n_removed_lines"),
        )

    blank_indices = F.transform(
        lines,
        lambda line, i: F.when(F.ltrim(line, F.lit(" " + _INLINE_WHITESPACE)) == "", i),
    )
    return let(F.filter(blank_indices, F.isnotnull), build_result)
