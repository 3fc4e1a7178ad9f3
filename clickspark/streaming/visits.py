"""Streaming tables for customer sessions and abandoned carts.

Spark's session windows and stream-stream joins emit results only after the watermark has passed, and
drop late data. These jobs use the stored table as state instead: each micro-batch is aggregated, merged
with the stored rows for its customers and days, and written back as upserts and deletes, so late
events are never dropped.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.analytics.sessions import SESSION_GAP
from clickspark.functions.times import DAY, HOUR, to_micros, period_start, add_interval
from clickspark.operators.events import (
    ADD_TO_CART,
    PLACED_ORDER,
    customer_events,
    is_type,
)
from clickspark.operators.rows import collect_pushdown_values, join_totals
from clickspark.operators.timeline import number_sessions, aggregate_partial_sessions
from clickspark.sources.tables import AppendTable, KeyedTable
from clickspark.streaming.runtime import StreamingJob, StreamOptions, start_batches
from clickspark.workspace import cached

# A filter with more OR clauses than this would prune little data and slow down query planning.
_MAX_TIME_RANGES = 50

TimeRanges = list[tuple[Column, Column]]


class LiveSessions:
    """A table with one row per customer session. Late events can extend or merge existing sessions."""

    FIELDS = ("type", "event.customer_id", "event.timestamp")

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        schema = "customer_id bigint, session_start timestamp, session_end timestamp, events bigint, orders bigint"
        self._table = KeyedTable(
            spark,
            path,
            schema,
            ["customer_id", "session_start"],
            sort_by="session_start",
        )
        self._gap = gap

    def follow(self, events: DataFrame, options: StreamOptions) -> StreamingJob:
        """Start a streaming job that updates the table from enriched events."""
        activity = customer_events(events).select(
            "customer_id", "event_time", is_type(PLACED_ORDER).alias("order")
        )
        return start_batches(activity, self._apply, options)

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self._table.read()

    def _apply(self, batch_df: DataFrame, load_id: str) -> None:
        aggregations = (
            F.count("*").alias("events"),
            F.count_if("order").alias("orders"),
        )
        with cached(
            aggregate_partial_sessions(
                batch_df, ["customer_id"], "event_time", self._gap, *aggregations
            )
        ) as batch_sessions:
            time_ranges = (
                []
                if self._table.is_new()
                else _get_active_time_ranges(batch_sessions, "piece", self._gap)
            )
            stored_sessions = self._table.read(
                batch_sessions.select("customer_id"),
                _overlaps_time_ranges(time_ranges, "session_start", "session_end"),
            )
            stored_sessions = stored_sessions.withColumnsRenamed(
                {"session_start": "first_at", "session_end": "last_at"}
            )
            partial_sessions = batch_sessions.unionByName(
                stored_sessions, allowMissingColumns=True
            )
            self._table.apply(
                self._changes(
                    number_sessions(partial_sessions, ["customer_id"], self._gap)
                ),
                load_id,
            )

    @staticmethod
    def _changes(partial_sessions: DataFrame) -> DataFrame:
        """Return upserts for sessions with new events, and deletes for stored sessions merged into them."""
        session_window = Window.partitionBy("customer_id", "session_no")
        merged = partial_sessions.select(
            "customer_id",
            F.col("first_at").alias("session_start"),
            F.max("last_at").over(session_window).alias("session_end"),
            F.sum("events").over(session_window).alias("events"),
            F.sum("orders").over(session_window).alias("orders"),
            (F.count("piece").over(session_window) > 0).alias("changed"),
            (F.row_number().over(session_window.orderBy("first_at")) == 1).alias(
                "leads"
            ),
            (F.isnull("piece") & (F.col("first_at") > F.col("session_start"))).alias(
                KeyedTable.DELETED
            ),
        )
        return merged.filter(
            (F.col("changed") & F.col("leads")) | F.col(KeyedTable.DELETED)
        )


class AbandonedCarts:
    """A table of cart additions not followed by an order from the same customer within `timeout`.

    Time is bucketed into periods of length `timeout`. An addition is converted if and only if the last
    order in its period is at or after it, or the first order in the next period is within the timeout.
    Two timestamps per customer and period thus summarize all orders, which avoids joining each
    addition to every order.
    """

    FIELDS = ("type", "event.customer_id", "event.timestamp", "event.product")

    _ADDITION = ("customer_id", "product", "added_at")

    def __init__(self, spark: SparkSession, path: str, timeout: timedelta = HOUR):
        additions_schema = "customer_id bigint, product bigint, added_at timestamp"
        orders_schema = "customer_id bigint, period timestamp, last_inside timestamp, first_after timestamp"
        self._open = KeyedTable(
            spark, f"{path}/open", additions_schema, self._ADDITION, sort_by="added_at"
        )
        self._orders = AppendTable(spark, f"{path}/orders", orders_schema)
        self._patience = timeout

    def follow(self, events: DataFrame, options: StreamOptions) -> StreamingJob:
        """Start a streaming job that updates the table from enriched events. Late orders retract converted additions."""
        is_relevant = is_type(PLACED_ORDER) | (
            is_type(ADD_TO_CART) & F.isnotnull("product")
        )
        activity = customer_events(events, only=is_relevant).select(
            "customer_id", "type", "product", "event_time"
        )
        return start_batches(activity, self._apply, options)

    def read(self) -> DataFrame:
        """Return all unconverted cart additions, including those still within the timeout."""
        return self._open.read()

    def _apply(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            orders = batch_df.filter(is_type(PLACED_ORDER))
            self._orders.append(self._order_periods(orders), load_id)
            time_ranges = (
                []
                if self._open.is_new()
                else _get_active_time_ranges(batch_df, "event_time", 2 * self._patience)
            )
            new_additions = batch_df.filter(is_type(ADD_TO_CART)).withColumnRenamed(
                "event_time", "added_at"
            )
            stored_additions = self._open.read(
                orders.select("customer_id"),
                _overlaps_time_ranges(time_ranges, "added_at", "added_at"),
            )
            candidates = (
                new_additions.select(*self._ADDITION, F.lit(False).alias("listed"))
                .unionByName(stored_additions.withColumn("listed", F.lit(True)))
                .groupBy(*self._ADDITION)
                .agg(F.max("listed").alias("listed"))
            )
            stored_orders = self._orders.read().filter(
                _overlaps_time_ranges(time_ranges, "period", "period")
            )
            self._open.apply(self._changes(candidates, stored_orders), load_id)

    def _order_periods(self, orders: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        order_period = period_start(event_time, self._patience)
        exploded_orders = orders.withColumn(
            "period",
            F.explode(
                F.array(order_period, add_interval(order_period, -self._patience))
            ),
        )
        periods = exploded_orders.groupBy("customer_id", "period").agg(
            F.max(F.when(F.col("period") == order_period, event_time)).alias(
                "last_inside"
            ),
            F.min(F.when(F.col("period") < order_period, event_time)).alias(
                "first_after"
            ),
        )
        return periods.sortWithinPartitions("period")

    def _changes(self, candidates: DataFrame, orders: DataFrame) -> DataFrame:
        """Return inserts for new unconverted additions, and deletes for stored additions that have converted."""
        periods = orders.groupBy("customer_id", "period").agg(
            F.max("last_inside").alias("last_inside"),
            F.min("first_after").alias("first_after"),
        )
        added_at = F.col("added_at")
        is_converted = (F.col("last_inside") >= added_at) | (
            F.col("first_after") <= add_interval(added_at, self._patience)
        )
        candidates_with_period = candidates.withColumn(
            "period", period_start(added_at, self._patience)
        )
        return (
            join_totals(
                candidates_with_period, periods, ["customer_id", "period"], "left"
            )
            .withColumn(KeyedTable.DELETED, F.coalesce(is_converted, F.lit(False)))
            .filter(F.col(KeyedTable.DELETED) == F.col("listed"))
        )


def _get_active_time_ranges(
    df: DataFrame, time_col: str, margin: timedelta
) -> TimeRanges:
    """Return the ranges of consecutive days in `df`, padded by `margin`, or an empty list if there are too many."""
    days = set(collect_pushdown_values(df, F.unix_date(F.to_date(time_col))) or ())
    start_days, end_days = (
        sorted(day for day in days if day + step not in days) for step in (-1, 1)
    )
    if len(start_days) > _MAX_TIME_RANGES:
        return []
    return [
        (
            _timestamp_from_epoch_offset(start_day * DAY - margin),
            _timestamp_from_epoch_offset((end_day + 1) * DAY + margin),
        )
        for start_day, end_day in zip(start_days, end_days, strict=True)
    ]


def _overlaps_time_ranges(
    time_ranges: TimeRanges, start_col: str, end_col: str
) -> Column:
    """Build a predicate that prunes the scan to rows overlapping any range. With no ranges, all rows match."""
    overlaps = [
        (F.col(end_col) >= start) & (F.col(start_col) <= end)
        for start, end in time_ranges
    ]
    return reduce(or_, overlaps) if overlaps else F.lit(True)


def _timestamp_from_epoch_offset(offset: timedelta) -> Column:
    return F.timestamp_micros(F.lit(to_micros(offset)))
