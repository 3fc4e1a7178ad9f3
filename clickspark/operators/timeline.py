"""Skew-resistant operators for order-dependent, per-key computations.

A window partitioned by key sorts all of that key's rows in one task. These operators split each key's
rows into ordered ranges (slices) instead. Row-level windows cover a single slice, and values needed
from other slices are propagated through an aggregate with one row per slice.

Operators that take `sliced_df` expect a `slice` column that is non-decreasing in each key's sort order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickspark.functions.times import (
    to_micros,
    micros_between,
    period_start,
    add_interval,
)
from clickspark.operators.rows import top_per_group
from clickspark.workspace import materialize, materialize_with_metrics

SLICE_WIDTH = timedelta(hours=1)
ROWS_PER_SAMPLE = 25_000

Direction = Literal["before", "after"]

_MIN_SPLIT_POINTS = 8
_SPLIT_POINT_BITS = 8
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_time_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    width: timedelta = SLICE_WIDTH,
    rows_per_sample: int = ROWS_PER_SAMPLE,
) -> DataFrame:
    """Add a `slice` column identifying each row's time period, or its sub-range if the period is skewed.

    The first `order_by` column must be a timestamp. A burst or a stuck clock can put much of the data
    into one period of one key. To detect this, about one in `rows_per_sample` sort keys is sampled by
    hash. A period with more than one task's share of the samples is split at sampled sort keys into
    at most 256 slices. No rows are dropped.
    """
    sliced_df = df.withColumn(
        "slice", F.unix_micros(period_start(F.col(order_by[0]), width))
    )
    period_keys = [*keys, "slice"]
    sort_key = F.struct(*order_by)
    is_sampled = F.xxhash64(*keys, *order_by) % rows_per_sample == 0
    samples, metrics = materialize_with_metrics(
        sliced_df.filter(is_sampled)
        .select(*period_keys, sort_key.alias("cut"))
        .distinct(),
        landmarks=F.count("*"),
    )
    skew_threshold = max(
        _MIN_SPLIT_POINTS,
        metrics["landmarks"]
        // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    skewed_periods = (
        samples.groupBy(period_keys).count().filter(F.col("count") > skew_threshold)
    )
    if metrics["landmarks"] <= skew_threshold or skewed_periods.isEmpty():
        return sliced_df

    split_points = top_per_group(
        samples.join(skewed_periods, period_keys, "left_semi"),
        period_keys,
        [F.hash("cut")],
        2**_SPLIT_POINT_BITS - 1,
    )
    range_bounds = materialize(
        split_points.groupBy(period_keys).agg(
            F.sort_array(F.collect_list("cut")).alias("cuts")
        )
    )
    bucketed_df = sliced_df.join(range_bounds, period_keys, "left").withColumn(
        "part", F.lit(0)
    )
    bucket = F.col("part")
    # Binary search over the split points, unrolled so that it runs as generated code.
    for step in (2**bit for bit in reversed(range(_SPLIT_POINT_BITS))):
        bucketed_df = bucketed_df.withColumn(
            "part",
            F.when(
                F.get("cuts", bucket + step - 1) <= sort_key, bucket + step
            ).otherwise(bucket),
        )
    return bucketed_df.select(*df.columns, (F.col("slice") + bucket).alias("slice"))


def with_next_row(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order_by` columns, plus a `next` struct of the next row's `order_by` values."""
    previous_slice = F.lag("slice").over(Window.partitionBy(*keys).orderBy("slice"))
    boundary_rows = (
        sliced_df.groupBy(*keys, "slice")
        .agg(F.min(F.struct(*order_by)).alias("head"))
        .select(
            *keys, "head.*", previous_slice.alias("slice"), F.lit(False).alias("own")
        )
        .filter(F.isnotnull("slice"))
    )
    combined_df = sliced_df.select(
        *keys, *order_by, "slice", F.lit(True).alias("own")
    ).union(boundary_rows)
    next_row = F.lead(F.struct(*order_by)).over(
        Window.partitionBy(*keys, "slice").orderBy(*order_by)
    )
    return combined_df.withColumn("next", next_row).filter("own").drop("slice", "own")


def with_asof_match(
    sliced_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *directions: Direction,
) -> DataFrame:
    """As-of match each row to the nearest row with the same key and a non-null `value_col`.

    Each direction adds a struct column of the same name with the time difference (`gap_micros`) and the
    matched value (`mark`), or null if there is no match. Equal timestamps match in both directions,
    and ties resolve to the smallest value.
    """
    # Negate time for "before", so the nearest match is always the minimum at or after the current row.
    signed_times = {
        direction: F.unix_micros(time_col) * (-1 if direction == "before" else 1)
        for direction in directions
    }

    def build_candidate(direction: Direction) -> Column:
        return F.when(
            F.isnotnull(value_col),
            F.struct(
                signed_times[direction].alias("at"), F.col(value_col).alias("mark")
            ),
        )

    def build_window(
        direction: Direction, order_col: str, *partition_cols: str
    ) -> WindowSpec:
        # Slice summary rows have a null timestamp, so they sort first in both directions.
        sort_order = (
            F.asc_nulls_first(order_col)
            if direction == "before"
            else F.desc_nulls_first(order_col)
        )
        return Window.partitionBy(*partition_cols).orderBy(sort_order)

    def format_match(direction: Direction) -> Column:
        gap = (F.col(f"{direction}.at") - signed_times[direction]).alias("gap_micros")
        return F.when(F.isnotnull(direction), F.struct(gap, f"{direction}.mark"))

    candidates = sliced_df.withColumns(
        {direction: build_candidate(direction) for direction in directions}
    )
    slice_summaries = (
        candidates.groupBy(*keys, "slice")
        .agg(*(F.min(direction).alias(direction) for direction in directions))
        .withColumns(
            {
                direction: F.min(direction).over(
                    build_window(direction, "slice", *keys).rowsBetween(
                        *_PRECEDING_ROWS
                    )
                )
                for direction in directions
            }
        )
        .filter(F.coalesce(*directions).isNotNull())
    )
    return (
        candidates.unionByName(slice_summaries, allowMissingColumns=True)
        .withColumns(
            {
                direction: F.min(direction).over(
                    build_window(direction, time_col, *keys, "slice")
                )
                for direction in directions
            }
        )
        .filter(F.isnotnull(time_col))
        .withColumns({direction: format_match(direction) for direction in directions})
        .drop("slice")
    )


def with_running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per key, including the current row."""
    increments = sliced_df.withColumns(
        {"step": amount.cast("long"), "own": F.lit(True)}
    )
    preceding_total = F.sum("step").over(
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*_PRECEDING_ROWS)
    )
    slice_offsets = increments.groupBy(*keys, "slice").agg(F.sum("step").alias("step"))
    slice_offsets = slice_offsets.withColumns(
        {"step": preceding_total, "own": F.lit(False)}
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("own", *order_by)
    running_total = F.sum("step").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = increments.unionByName(slice_offsets, allowMissingColumns=True).withColumn(
        "running_total", running_total
    )
    return totals.filter("own").drop("slice", "step", "own")


def trailing_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, window_duration: timedelta
) -> DataFrame:
    """Return each key's rolling row count as `trailing`, at every timestamp where it may change.

    The window at time t is (t - `window_duration`, t]. Each row contributes +1 at its timestamp and -1
    when it expires, so the count is a running total. A sliding window frame would be recomputed for
    every row, which takes quadratic time during a burst.
    """
    endpoints = df.select(
        *keys,
        F.posexplode(
            F.array(time_col, add_interval(F.col(time_col), window_duration))
        ).alias("expires", time_col),
    )
    deltas = endpoints.groupBy(*keys, time_col).agg(
        F.sum(1 - 2 * F.col("expires")).alias("change")
    )
    totals = with_running_total(
        with_time_slices(deltas, keys, [time_col]),
        keys,
        [F.col(time_col)],
        F.col("change"),
    )
    return totals.select(*keys, time_col, F.col("running_total").alias("trailing"))


def aggregate_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregations: Column,
) -> DataFrame:
    """Pre-aggregate rows into partial sessions (`first_at` to `last_at`), each within a single session.

    A period of width `gap` cannot contain a session boundary, so no sort is needed, and map-side
    aggregation reduces a hot key to one row per period. `piece` is the start of the period.
    """
    return df.groupBy(*keys, period_start(F.col(time_col), gap).alias("piece")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *aggregations,
    )


def number_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_no` and `session_start`, grouping partial sessions that overlap or are at most `gap` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    idle_micros = micros_between(
        F.max("last_at").over(key_window.rowsBetween(*_PRECEDING_ROWS)),
        F.col("first_at"),
    )
    flagged_df = partial_sessions.withColumn(
        "opens_at",
        F.when(
            F.coalesce(idle_micros > to_micros(gap), F.lit(True)), F.col("first_at")
        ),
    )
    return flagged_df.withColumns(
        {
            "session_no": F.count("opens_at").over(key_window),
            "session_start": F.max("opens_at").over(key_window),
        }
    ).drop("opens_at")
