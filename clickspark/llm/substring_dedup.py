"""Substring deduplication using matching statistics against sharded FM-indexes.

Querying every shard with every document would be quadratic, so shards are partitioned by content instead. The
*anchor* of a window is the smallest hash among its word n-grams (a minimizer: Roberts et al., 2004). Identical
windows have the same anchor, and adjacent windows that share one form a *passage*. The anchor is the shard key,
so each passage is searched in just one index, and is skipped if its anchor occurs nowhere else. Hashes
only route passages; the index alone determines whether words match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import expand_counts, run_offsets
from clickspark.llm.documents import (
    DEFAULT_FIELDS,
    DOC_KEY,
    DocumentFields,
    join_doc_results,
    with_struct_fields,
)
from clickspark.llm.fm_index import FMIndex
from clickspark.llm.words import (
    factorize_and_hash,
    join_words,
    split_words,
    join_word_spans,
)
from clickspark.operators.skew import SALT_COLUMN, HotKeys, join_salted
from clickspark.session import configure
from clickspark.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

WORDS_PER_SHARD = 500_000

_POSITION_KEY = [*DOC_KEY, "start"]
_POSITION_COLUMNS = "doc bigint, stamp bigint, start bigint"
_PASSAGES_PER_BATCH = 20_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def dedupe_substrings(
    docs: DataFrame,
    window: int = 20,
    words_per_shard: int = WORDS_PER_SHARD,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Adds `n_words`, `n_removed`, `removed_spans` (zero-based word positions, end-exclusive) and `kept_text`,
    the remaining words joined by single spaces. Words are split on ASCII whitespace and are not normalized.
    Earlier means in an earlier document or at an earlier position in the same one, where the two occurrences may
    overlap. Duplicates are detected on the original input. `words_per_shard` limits memory per task and does
    not affect the result.

    A null text has no words, and nothing is removed from a text shorter than the window. See `documents` for
    how null ids, duplicate ids and other columns are handled.
    """
    spans = repeated_intervals(docs, window, words_per_shard, fields)
    spans_by_doc = materialize(
        spans.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    release_materialized(spans)
    joined, result_col = join_doc_results(docs, spans_by_doc, fields)
    return with_struct_fields(
        joined, _remove_spans(fields.utf8(), F.col(result_col)["spans"])
    ).drop(result_col)


def repeated_intervals(
    docs: DataFrame, window: int, words_per_shard: int, fields: DocumentFields
) -> DataFrame:
    """Return the word intervals [`start`, `end`) that repeat earlier text. Intervals within a document may overlap."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    configure(docs.sparkSession)
    texts = docs.select(*fields.key(), fields.utf8().alias("text"))
    candidates = _find_shared_passages(
        texts, window, crowd=words_per_shard // (2 * window)
    )
    schema = f"{_POSITION_COLUMNS}, route bigint, length bigint, indexed boolean, streamed boolean, words binary"
    passages, metrics = materialize_with_metrics(
        texts.join(candidates, DOC_KEY).mapInArrow(
            lambda batches: _extract_passages(batches, window), schema
        ),
        words=F.sum(F.when(F.col("indexed"), F.col("length"))),
    )
    release_materialized(candidates)

    sharded = passages.withColumn(
        "shard",
        F.pmod(F.xxhash64("route"), (metrics["words"] or 0) // words_per_shard + 1),
    )
    # Index each distinct passage once, at its earliest position, regardless of how many copies query the index.
    deduplicated = (
        sharded.filter("indexed")
        .groupBy("shard", "words")
        .agg(F.min(F.struct(*_POSITION_KEY)).alias("place"))
    )
    indexed = deduplicated.select(
        "shard", "place.*", "words", F.lit(False).alias("streamed")
    )
    streamed = sharded.filter("streamed").select(indexed.columns)
    hot_keys = HotKeys.of(streamed, ["shard"])
    salted = hot_keys.in_every_lane(indexed).unionByName(
        hot_keys.in_one_lane(streamed, *_POSITION_KEY)
    )
    salted = salted.repartition("shard", SALT_COLUMN).sortWithinPartitions(
        "shard", SALT_COLUMN, "streamed", "words"
    )
    intervals = materialize(
        salted.mapInArrow(
            lambda batches: _search_shards(batches, window),
            f"{_POSITION_COLUMNS}, end bigint",
        )
    )
    release_materialized(passages)
    return intervals


def _find_shared_passages(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each document's `passages` whose anchor occurs more than once, with their processing flags.

    An anchor's first passage has no earlier match, so it is not `streamed` as a query. Its last passage has no
    later match, so it is not `indexed`. Anchors with more than `crowd` passages are hot keys, flagged `crowded`.
    """
    schema = f"{_POSITION_COLUMNS}, length bigint, anchor bigint"
    runs = materialize(
        texts.mapInArrow(
            lambda batches: (_find_anchor_runs(batch, window) for batch in batches),
            schema,
        )
    )
    repeated_anchors = materialize(
        runs.groupBy("anchor").count().filter(F.col("count") > 1)
    )
    hot_keys = HotKeys(repeated_anchors, ["anchor"])
    shared_runs = materialize(
        join_salted(runs, repeated_anchors, ["anchor"], _POSITION_KEY, hot=hot_keys)
    )
    release_materialized(runs)

    position = F.struct(*_POSITION_KEY)
    anchor_bounds = shared_runs.groupBy("anchor").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    passage = F.struct(
        "start",
        "length",
        "anchor",
        (position < F.col("last")).alias("indexed"),
        (position > F.col("first")).alias("streamed"),
        (F.col("count") > crowd).alias("crowded"),
    )
    runs_with_bounds = join_salted(
        shared_runs, anchor_bounds, ["anchor"], _POSITION_KEY, hot=hot_keys
    )
    candidates = materialize(
        runs_with_bounds.groupBy(*DOC_KEY).agg(F.collect_set(passage).alias("passages"))
    )
    release_materialized(repeated_anchors, shared_runs)
    return candidates


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the `start`, `length` in words and `anchor` of each passage in a batch of documents."""
    words, offsets = split_words(batch["text"])
    ngram_size = max(1, 2 * window // 5)
    word_hashes = np.pad(factorize_and_hash(words)[1], (0, 2 * window))
    ngram_hashes = np.zeros(len(words) + window, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = (
            ngram_hashes
            ^ ngram_hashes >> np.uint64(29)
            ^ word_hashes[shift : shift + len(ngram_hashes)]
        ) * _HASH_MULTIPLIER

    min_hashes = ngram_hashes[: len(words)].copy()
    min_offsets = np.zeros(len(words), np.int32)
    for shift in range(1, window - ngram_size + 1):
        shifted_hashes = ngram_hashes[shift : shift + len(words)]
        min_offsets[shifted_hashes < min_hashes] = shift
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)

    doc_idx, start = expand_counts(np.maximum(np.diff(offsets) - window + 1, 0))
    window_starts = offsets[doc_idx] + start
    bounds = run_offsets(window_starts + min_offsets[window_starts])
    run_starts = bounds[:-1]
    runs = {
        "start": start[run_starts],
        "length": np.diff(bounds) + window - 1,
        "anchor": min_hashes[window_starts[run_starts]].view("i8"),
    }
    return pa.record_batch(
        {**{key: batch[key].take(doc_idx[run_starts]) for key in DOC_KEY}, **runs}
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the words of each candidate passage with its shard key, `route`.

    The passages of a hot anchor could overflow a shard. They are split into individual windows and routed by
    a hash of all their words, which spreads distinct windows across shards while co-locating identical ones.
    """
    for batch in batches:
        words, offsets = split_words(batch["text"])
        doc_idx = pc.list_parent_indices(batch["passages"]).to_numpy()
        flat_passages = batch["passages"].flatten()
        candidates = {
            field.name: flat_passages.field(field.name).to_numpy(zero_copy_only=False)
            for field in flat_passages.type
        }
        passage_idx, shifts = expand_counts(
            np.where(candidates["crowded"], candidates["length"] - window + 1, 1)
        )
        for chunk_start in range(0, len(passage_idx), _PASSAGES_PER_BATCH):
            chunk = passage_idx[chunk_start : chunk_start + _PASSAGES_PER_BATCH]
            start = (
                candidates["start"][chunk]
                + shifts[chunk_start : chunk_start + _PASSAGES_PER_BATCH]
            )
            is_hot = candidates["crowded"][chunk]
            shard_key = candidates["anchor"][chunk]
            length = np.where(is_hot, window, candidates["length"][chunk])
            passages = join_word_spans(words, offsets[doc_idx[chunk]] + start, length)
            shard_key[is_hot] = factorize_and_hash(passages.filter(is_hot))[1].view(
                "i8"
            )
            position = {key: batch[key].take(doc_idx[chunk]) for key in DOC_KEY} | {
                "start": start
            }
            flags = {flag: candidates[flag][chunk] for flag in ("indexed", "streamed")}
            yield pa.record_batch(
                {
                    **position,
                    "route": shard_key,
                    "length": length,
                    **flags,
                    "words": passages,
                }
            )


class _ShardIndex:
    """FM-index for one shard, with mappings from words to symbols and from index positions to corpus positions."""

    def __init__(self, passages: pa.Table, window: int):
        passages = passages.sort_by([(name, "ascending") for name in _POSITION_KEY])
        words, self._offsets = split_words(passages["words"].combine_chunks())
        encoded = words.dictionary_encode()
        self._window = window
        self._vocabulary = encoded.dictionary
        self._places = [passages[name].to_numpy() for name in _POSITION_KEY]
        self._index = FMIndex(encoded.indices.to_numpy(), self._offsets, window)

    def repeated_intervals(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return the intervals covered by full-window matches with an earlier occurrence in the corpus."""
        # The input is sorted, so duplicate passages are adjacent and share a single lookup.
        encoded = passages["words"].dictionary_encode()
        words, offsets = split_words(encoded.dictionary)
        symbols = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        lengths, rows = self._index.matching_statistics(symbols, offsets)
        hits = np.flatnonzero(lengths >= self._window)
        earliest = self._places_of(self._index.earliest_window(rows[hits]))

        passage_codes = encoded.indices.to_numpy()
        hit_offsets = np.searchsorted(hits, offsets)
        passage_idx, local_hit_idx = expand_counts(np.diff(hit_offsets)[passage_codes])
        hit_idx = hit_offsets[passage_codes][passage_idx] + local_hit_idx
        doc, stamp, start = (
            passages[name].to_numpy()[passage_idx] for name in _POSITION_KEY
        )
        start = start + hits[hit_idx] - offsets[passage_codes][passage_idx]
        first = [column[hit_idx] for column in earliest]
        is_later = np.select(
            [doc != first[0], stamp != first[1]],
            [doc > first[0], stamp > first[1]],
            start > first[2],
        )
        doc = doc[is_later]
        stamp = stamp[is_later]
        start = start[is_later]
        bounds = run_offsets(doc, stamp, start - np.arange(len(start)))
        run_starts = bounds[:-1]
        end = start[bounds[1:] - 1] + self._window
        return pa.record_batch(
            {
                "doc": doc[run_starts],
                "stamp": stamp[run_starts],
                "start": start[run_starts],
                "end": end,
            }
        )

    def _places_of(self, positions: np.ndarray) -> list[np.ndarray]:
        """Map word positions in the index to corpus positions (`doc`, `stamp`, `start`)."""
        passage_idx = np.searchsorted(self._offsets, positions, "right") - 1
        doc, stamp, start = (column[passage_idx] for column in self._places)
        return [doc, stamp, start + positions - self._offsets[passage_idx]]


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard of a sorted partition in turn, then query it with its streamed passages one batch at a time."""

    def slice_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("shard", SALT_COLUMN, "streamed")
            ]
            for start, end in pairwise(run_offsets(*keys)):
                yield tuple(key[start] for key in keys), batch.slice(start, end - start)

    shard_index = None
    indexed_group = None
    for (*group, is_streamed), slices in groupby(
        slice_by_key(), key=lambda keyed_slice: keyed_slice[0]
    ):
        if not is_streamed:
            shard_index, indexed_group = (
                _ShardIndex(pa.Table.from_batches(rows for _, rows in slices), window),
                group,
            )
        elif group == indexed_group:
            yield from (shard_index.repeated_intervals(rows) for _, rows in slices)


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf(
        "n_words long, n_removed long, removed_spans array<struct<start long, end long>>, kept_text string"
    )
    def remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        base_offsets = offsets[pc.list_parent_indices(spans).to_numpy()]
        flat_spans = spans.flatten()
        start_counts, end_counts = (
            np.bincount(
                base_offsets + flat_spans.field(endpoint).to_numpy(),
                minlength=len(words) + 1,
            )
            for endpoint in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        removed_idx = np.flatnonzero(is_removed)
        doc_idx = np.searchsorted(offsets, removed_idx, "right") - 1
        bounds = run_offsets(doc_idx, removed_idx - np.arange(len(removed_idx)))
        start = (removed_idx - offsets[doc_idx])[bounds[:-1]]
        merged_spans = pa.StructArray.from_arrays(
            [start, start + np.diff(bounds)], ["start", "end"]
        )
        removed_offsets = np.searchsorted(removed_idx, offsets)
        kept_text = pc.binary_replace_slice(
            join_words(words.filter(~is_removed), offsets - removed_offsets),
            -1,
            2**31 - 1,
            b"",
        )
        results = {
            "n_words": np.diff(offsets),
            "n_removed": np.diff(removed_offsets),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(bounds, removed_offsets), merged_spans
            ),
            "kept_text": kept_text.view(pa.string()),
        }
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    return remove_word_spans(text, spans)
