"""Sessionization of customer events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.times import micros_between, period_start
from clickspark.operators.events import (
    PLACED_ORDER,
    customer_events,
    distinct_events,
    is_type,
)
from clickspark.operators.timeline import number_sessions, aggregate_partial_sessions

SESSION_GAP = timedelta(minutes=30)


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Label each timestamped customer event with its session number and session start time."""
    df = customer_events(events).select("customer_id", "id", "event_time")
    sessions = number_sessions(
        aggregate_partial_sessions(df, ["customer_id"], "event_time", gap),
        ["customer_id"],
        gap,
    )
    bucketed = df.withColumn("piece", period_start(F.col("event_time"), gap))
    return bucketed.join(sessions, ["customer_id", "piece"]).select(
        *df.columns, "session_no", "session_start"
    )


def landing_pages(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute sessions, bounces, conversions and mean session duration per landing page."""
    deduped = distinct_events(
        customer_events(events),
        "customer_id",
        "event_time",
        "address",
        is_type(PLACED_ORDER).alias("order"),
    )
    page_view = F.when(F.isnotnull("address"), F.struct("event_time", "id", "address"))
    aggs = (
        F.count("*").alias("events"),
        F.bool_or("order").alias("order"),
        F.min(page_view).alias("first_view"),
    )
    partial_sessions = number_sessions(
        aggregate_partial_sessions(deduped, ["customer_id"], "event_time", gap, *aggs),
        ["customer_id"],
        gap,
    )
    sessions = partial_sessions.groupBy("customer_id", "session_no").agg(
        F.min("first_view")["address"].alias("address"),
        F.sum("events").alias("events"),
        F.bool_or("order").alias("order"),
        (micros_between(F.min("first_at"), F.max("last_at")) / 1e6).alias("seconds"),
    )
    return (
        sessions.filter(F.isnotnull("address"))
        .groupBy("address")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("bounces"),
            F.count_if("order").alias("with_order"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
