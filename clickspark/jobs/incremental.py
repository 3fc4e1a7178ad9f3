"""Incrementally updated tables that process each load without rereading earlier events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.operators.events import (
    PLACED_ORDER,
    customer_events,
    flatten,
    is_customer,
    is_type,
)
from clickspark.operators.rows import compute_once, prune_to_incoming
from clickspark.sources.tables import AppendTable, KeyedTable
from clickspark.workspace import cached


class DailyUserCounts:
    """Distinct customer counts per day key, with an audit trail of corrections for late-arriving events.

    `members` stores the customers counted for each day, `history` the increments, and `counts` the current totals.
    """

    FIELDS = ("event.customer_id", "event.timestamp", "metadata.timestamp")

    def __init__(self, spark: SparkSession, path: str):
        self.members = AppendTable(
            spark,
            f"{path}/members",
            "day_key string, customer_id bigint, arrival_date date",
        )
        self.history = AppendTable(
            spark,
            f"{path}/history",
            "day_key string, arrival_date date, added bigint, unique_users bigint",
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", "day_key string, unique_users bigint", ["day_key"]
        )

    def apply(self, events: DataFrame, load: str) -> None:
        """Apply a load, which must cover complete arrival dates later than those of all previous loads.

        Each step reads the persisted output of the previous step, so a retry resumes where the load stopped.
        """
        if not self.members.has(load):
            self._add_members(events, load)
        if not self.history.has(load):
            self.history.append(self._corrections(self.members.read(load)), load)
        latest_counts = (
            self.history.read(load)
            .groupBy("day_key")
            .agg(F.max("unique_users").alias("unique_users"))
        )
        self.counts.apply(latest_counts, load)

    def _add_members(self, events: DataFrame, load: str) -> None:
        key_columns = ["day_key", "customer_id"]
        first_arrival_date = F.to_date(F.min("arrival_time")).alias("arrival_date")
        with cached(
            customer_events(events, "arrival_time")
            .groupBy(key_columns)
            .agg(first_arrival_date)
        ) as incoming:
            new_members = incoming
            if self.members.load_count():
                new_members = incoming.join(
                    prune_to_incoming(self.members.read(), incoming, "day_key"),
                    key_columns,
                    "left_anti",
                )
            # Sort by day so that later loads can skip the row groups of unaffected days.
            self.members.append(new_members.sortWithinPartitions("day_key"), load)

    def _corrections(self, new_members: DataFrame) -> DataFrame:
        increments = new_members.groupBy("day_key", "arrival_date").agg(
            F.count("*").alias("added")
        )
        running_total = F.sum("added").over(
            Window.partitionBy("day_key").orderBy("arrival_date")
        )
        with_stored_counts = increments.join(self.counts.read(), "day_key", "left")
        return with_stored_counts.withColumn(
            "unique_users", F.coalesce("unique_users", F.lit(0)) + running_total
        )


class CustomerActivity:
    """One row per customer with totals, first and last activity, and the last page viewed."""

    FIELDS = ("id", "type", "event.customer_id", "event.timestamp", "event.page")

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "customer_id bigint, events bigint, orders bigint, first_seen timestamp, last_seen timestamp, "
            "last_view struct<event_time: timestamp, id: bigint, address: string>"
        )
        self._table = KeyedTable(spark, path, schema, ["customer_id"])

    def apply(self, events: DataFrame, load: str) -> None:
        """Merge a load's events into the table. Loads may arrive in any order, and a repeated `load` is ignored."""
        if self._table.has(load):
            return
        identified_events = compute_once(
            flatten(events).filter(is_customer()), "event_time", F.col("event_time")
        )
        is_timestamped_view = F.isnotnull("event_time") & F.isnotnull("address")
        event_metrics = identified_events.select(
            "customer_id",
            F.lit(1).alias("events"),
            is_type(PLACED_ORDER).cast("long").alias("orders"),
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
            F.when(is_timestamped_view, F.struct("event_time", "id", "address")).alias(
                "last_view"
            ),
        )
        with cached(self._combine(event_metrics)) as updates:
            existing = self._table.read(matching=updates.select("customer_id"))
            self._table.apply(self._combine(updates.unionByName(existing)), load)

    def read(self) -> DataFrame:
        """Return the current row for each customer."""
        return (
            self._table.read()
            .withColumn("last_address", F.col("last_view.address"))
            .drop("last_view")
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("customer_id").agg(
            F.sum("events").alias("events"),
            F.sum("orders").alias("orders"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("last_view").alias("last_view"),
        )
