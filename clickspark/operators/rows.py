"""General-purpose DataFrame helpers that keep query plans efficient at scale."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.times import to_interval_string
from clickspark.workspace import materialize

MAX_PUSHDOWN_VALUES = 1000
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def compute_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every reference.
    It cannot push the filter below a generator, and a single-element `explode` has negligible cost.
    """
    return rows.withColumn(col_name, F.explode(F.array(expr)))


def filter_not_null(rows: DataFrame, *col_names: str) -> DataFrame:
    """Keep rows where all the given derived columns are non-null, evaluating each column only once."""
    for col_name in col_names:
        rows = compute_once(rows, col_name, F.col(col_name)).filter(
            F.col(col_name).isNotNull()
        )
    return rows


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `place`.

    Spark also applies the limit map-side, so large groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= limit)


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate while allowing Spark to split hot keys across tasks.

    Skew join optimization only applies if both sides come directly from a shuffle, and an aggregate already
    partitioned by the join keys would not be reshuffled. Rebalancing its few rows adds that shuffle cheaply.
    """
    return rows.join(totals.hint("rebalance"), list(keys), how)


def with_share(
    rows: DataFrame, amount_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `share`: `amount_col` as a fraction of the group total, or of the grand total if `within` is empty.

    Totals are aggregated and joined back because a window would put an entire group in one task.
    The grouping columns must not be null.
    """
    rows = materialize(rows)
    totals = rows.groupBy(*within).agg(F.sum(amount_col).alias("total"))
    if not within:
        return rows.withColumn("share", F.col(amount_col) / totals.scalar())
    return (
        join_totals(rows, totals, within)
        .withColumn("share", F.col(amount_col) / F.col("total"))
        .drop("total")
    )


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a hot key would go to
    one task. After this step, each batch sends at most one row per key.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return rows.mapInArrow(keep_first_per_key, rows.schema)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], retention: timedelta | None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key no matter how late it arrives.

    Without `retention`, state is kept indefinitely. With it, a key expires that long after the micro-batch that
    added it, so a later duplicate is emitted again. The watermark uses processing time, so no row counts as late.
    """
    batch_deduped = deduplicate_within_batches(stream, keys)
    if retention is None:
        return batch_deduped.dropDuplicates(list(keys))
    watermarked = batch_deduped.withColumn(
        "seen_at", F.current_timestamp()
    ).withWatermark("seen_at", to_interval_string(retention))
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("seen_at")


def collect_pushdown_values(rows: DataFrame, column: Column) -> list | None:
    """Collect a column's distinct values for a literal filter, or return None if there are too many."""
    values = [
        row[0] for row in rows.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return values if len(values) <= MAX_PUSHDOWN_VALUES else None


def prune_to_incoming(
    existing: DataFrame, incoming: DataFrame, col_name: str
) -> DataFrame:
    """Filter `existing` to rows whose `col_name` value, such as a date, also appears in `incoming`.

    The values are pushed down as a literal filter to prune partitions and row groups. If there are too many,
    `existing` is returned unfiltered, so only use this before a join that does the exact matching.
    """
    # Collect as strings because a bad clock can produce dates outside Python's supported range.
    values = collect_pushdown_values(incoming, F.col(col_name).cast("string"))
    if values is None:
        return existing
    predicate = F.col(col_name).isin([value for value in values if value is not None])
    return existing.filter(
        predicate | F.col(col_name).isNull() if None in values else predicate
    )


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as JSON parsing.

    Otherwise, a few large row groups would limit parallelism to a few tasks. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )
