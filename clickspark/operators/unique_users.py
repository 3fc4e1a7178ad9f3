"""Daily distinct customer counts and their changelog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.sketches import estimate_audience_size, audience_sketch
from clickspark.functions.times import day_key
from clickspark.operators.ingest import parse_json, validate
from clickspark.operators.messages import message_columns
from clickspark.operators.rows import deduplicate_stream
from clickspark.schemas import LONG, STRING, Field, RecordSchema

# Project only the fields the count needs, so the others are never decoded or read.
COUNTED_FIELDS = ("event.customer_id", "event.timestamp")

# Schema of a changelog message's JSON value. It repeats the day from the message key for the data lake.
CHANGELOG_SCHEMA = RecordSchema(
    0,
    "clickstream.unique.users",
    1,
    (Field("TIMESTAMP", STRING), Field("UNIQUE_USERS", LONG)),
)


def customer_days(events: DataFrame) -> DataFrame:
    """Return the `day_key` and `customer_id` of each event with a non-null customer ID."""
    customer_events = events.filter(F.col("event.customer_id").isNotNull())
    return customer_events.select(
        day_key(F.col("event.timestamp")).alias("day_key"), "event.customer_id"
    )


def count_daily_users(
    events: DataFrame, retention: timedelta | None = None
) -> DataFrame:
    """Return the exact distinct customer count per day key for a batch or streaming DataFrame.

    Streaming state keeps every (day, customer) pair indefinitely unless `retention` is set.
    """
    dedup_keys = ["day_key", "customer_id"]
    if events.isStreaming:
        daily_customers = deduplicate_stream(
            customer_days(events), dedup_keys, retention
        )
    else:
        daily_customers = customer_days(events).distinct()
    return daily_customers.groupBy("day_key").agg(F.count("*").alias("unique_users"))


def estimate_daily_users(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct customer count per day key.

    Streaming state is one small row per day.
    """
    approx_users = estimate_audience_size(audience_sketch("customer_id"))
    return (
        customer_days(events)
        .groupBy("day_key")
        .agg(F.count("*").alias("events"), approx_users.alias("unique_users"))
    )


def to_changelog(counts: DataFrame) -> DataFrame:
    """Serialize each updated count as a JSON message keyed by day, with upper-case field names."""
    metric_cols = (
        F.col(name).alias(name.upper()) for name in counts.columns if name != "day_key"
    )
    value = F.to_json(F.struct(F.col("day_key").alias("TIMESTAMP"), *metric_cols))
    return counts.select(*message_columns(value, key=F.col("day_key")))


def parse_changelog(messages: DataFrame) -> DataFrame:
    """Add each changelog message's parsed `record` (TIMESTAMP, UNIQUE_USERS), or an `error` if invalid."""
    validated_df = validate(
        parse_json(messages, F.col("msg_value").cast("string"), "element"),
        CHANGELOG_SCHEMA,
    )
    parse_error = F.when(F.col("msg_value").isNull(), "null_value").when(
        F.col("element").isNull(), "not_json"
    )
    return validated_df.select(
        *messages.columns, "record", F.coalesce(parse_error, "error").alias("error")
    )


def changes_by_day(messages: DataFrame) -> DataFrame:
    """Convert valid changelog messages to per-day upserts, and tombstones to deletes (a null count)."""
    changes = parse_changelog(messages).filter(
        F.col("error").isNull() | F.col("msg_value").isNull()
    )
    return changes.select(
        F.col("msg_key").cast("string").alias("day_key"),
        "msg_offset",
        "msg_partition",
        F.col("record.UNIQUE_USERS").alias("unique_users"),
        F.col("record_ts").alias("updated_at"),
    )


def latest_per_day(changes: DataFrame) -> DataFrame:
    """Return the row with the highest offset per `day_key`, breaking ties by highest partition."""
    order_cols = ["msg_offset", "msg_partition"]
    value_cols = [
        name for name in changes.columns if name not in ("day_key", *order_cols)
    ]
    latest_df = changes.groupBy("day_key").agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest_df.select("day_key", "newest.*")
