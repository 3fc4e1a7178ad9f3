"""Data quality checks that the event schema cannot enforce: id uniqueness, timestamp validity and completeness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.times import to_micros, micros_between
from clickspark.operators.events import (
    arrival_time,
    event_time,
    fingerprint,
    flatten,
    is_customer,
)
from clickspark.operators.rows import compute_once, filter_not_null
from clickspark.schemas import RAW_EVENT
from clickspark.workspace import materialize

# Exclusive upper bound of each lateness bucket. Longer delays fall into 'older'.
LATENESS_BUCKETS = {
    "early": timedelta(0),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}

PERCENTILES = (50, 90, 99)

# A KLL sketch of this size has a rank error below 0.1% and stores longs without loss of precision.
_QUANTILE_SKETCH_SIZE = 4096


def find_id_conflicts(events: DataFrame) -> DataFrame:
    """Find ids shared by different events, where deduplicating by id would lose data.

    Nearly all ids are unique, so a first pass shuffles only hashes to find the few conflicts.
    """
    hashed = flatten(events).select(
        "id", fingerprint().alias("fingerprint"), "customer_id", "correlation_id"
    )
    conflict_flags = hashed.groupBy("id").agg(
        (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting")
    )
    return (
        hashed.join(
            materialize(conflict_flags.filter("conflicting")), "id", "left_semi"
        )
        .groupBy("id")
        .agg(
            F.count_distinct("fingerprint").alias("variants"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("correlation_id").alias("requests"),
        )
    )


def lateness_distribution(events: DataFrame) -> DataFrame:
    """Compute the count and share of events in each lateness bucket per arrival date."""
    arrivals = filter_not_null(flatten(events), "arrival_time")
    delays = compute_once(
        arrivals, "delay", micros_between(F.col("event_time"), F.col("arrival_time"))
    )
    bucket = F.when(F.isnull("delay"), "no_time")
    for name, upper_bound in LATENESS_BUCKETS.items():
        bucket = bucket.when(F.col("delay") < to_micros(upper_bound), name)
    grouped = delays.groupBy(
        F.to_date("arrival_time").alias("arrival_date"),
        bucket.otherwise("older").alias("band"),
    )
    daily_total = F.sum("events").over(Window.partitionBy("arrival_date"))
    return grouped.agg(F.count("*").alias("events")).withColumn(
        "share", F.col("events") / daily_total
    )


def delay_percentiles(records: DataFrame) -> DataFrame:
    """Estimate collection and enrichment latency percentiles per record date.

    `records` are enriched events with the `record_ts` of their message.
    """
    with_arrival = records.withColumn("arrived", arrival_time())
    stages = F.create_map(
        F.lit("collect"),
        micros_between(event_time(), F.col("arrived")),
        F.lit("enrich"),
        micros_between(F.col("arrived"), F.col("record_ts")),
    )
    delays = with_arrival.select(
        F.to_date("record_ts").alias("record_date"),
        F.explode(stages).alias("stage", "delay"),
    )
    sketches = (
        delays.filter(F.isnotnull("delay"))
        .groupBy("record_date", "stage")
        .agg(
            F.count("*").alias("messages"),
            F.kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return sketches.withColumns(
        {
            f"p{p}_micros": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
            for p in PERCENTILES
        }
    ).drop("sketch")


def reconcile_daily_users(events: DataFrame) -> DataFrame:
    """Reconcile daily customers by day key against UTC event date, counting those found on only one side."""
    lake_day = F.to_date("event_time").cast("string")
    activity = (
        flatten(events)
        .filter(is_customer())
        .select("customer_id", "day_key", lake_day.alias("lake_day"))
    )
    exploded = activity.select(
        "customer_id",
        F.posexplode(F.array("day_key", "lake_day")).alias("side", "day_text"),
    )
    customers = (
        exploded.filter(F.isnotnull("day_text"))
        .groupBy("day_text", "customer_id")
        .agg(
            (F.min("side") == 0).alias("by_key"), (F.max("side") == 1).alias("in_lake")
        )
    )
    return customers.groupBy("day_text").agg(
        F.count_if("by_key").alias("key_users"),
        F.count_if("in_lake").alias("lake_users"),
        F.count_if(~F.col("in_lake")).alias("key_only"),
        F.count_if(~F.col("by_key")).alias("lake_only"),
    )


def field_completeness(events: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per event type and nullable field."""
    nullable_cols = {
        field.name: F.col(path).cast("string")
        for path, field in RAW_EVENT.leaves()
        if field.nullable
    }
    unpivoted = events.withColumns(nullable_cols).unpivot(
        "type", list(nullable_cols), "field", "value"
    )
    counts = unpivoted.groupBy("type", "field", "value").agg(F.count("*").alias("rows"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return counts.groupBy("type", "field").agg(
        F.sum("rows").alias("events"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        count_rows_where(F.col("value") == "").alias("empty_count"),
        F.count("value").alias("distinct_values"),
    )
