"""Flattening, filtering and deduplication of events for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.text import page_address
from clickspark.functions.times import day_key, parse_time
from clickspark.operators.rows import filter_not_null
from clickspark.schemas import RAW_EVENT

# Event types used by reports. Types are free text and are matched exactly.
PAGE_VIEW = "page_view"
SEARCH = "search"
SEARCH_CLICK = "search_click"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PLACED_ORDER = "placed_order"

# Deduplication key: rows that match on all of these fields are duplicates, regardless of their metadata.
EVENT_FIELDS = tuple(field.name for _, field in RAW_EVENT.leaves())
DEVICE_COLUMNS = ("ip", "user_agent")


def is_type(*event_types: str) -> Column:
    """Return whether an event's type exactly matches any of `event_types`."""
    return F.col("type").isin(*event_types)


def is_customer() -> Column:
    """Return whether a flattened event has a customer id."""
    return F.col("customer_id").isNotNull()


def is_page_view() -> Column:
    """Return whether a flattened event is a page view with a non-null page, and so has an `address`."""
    return is_type(PAGE_VIEW) & F.col("page").isNotNull()


def event_time() -> Column:
    """Return the client timestamp of a nested event, or null if it is invalid."""
    return parse_time(F.col("event.timestamp"))


def arrival_time() -> Column:
    """Return the time at which the collector accepted a nested, enriched event."""
    return parse_time(F.col("metadata.timestamp"))


def flatten(events: DataFrame) -> DataFrame:
    """Flatten enriched events and add derived columns. Spark prunes any that a report does not use."""
    return events.select(
        "id",
        "type",
        "event.*",
        "metadata.correlation_id",
        event_time().alias("event_time"),
        arrival_time().alias("arrival_time"),
        day_key(F.col("event.timestamp")).alias("day_key"),
        F.when(is_type(PAGE_VIEW), page_address(F.col("event.page"))).alias("address"),
    )


def customer_events(
    events: DataFrame, time_col: str = "event_time", only: Column | None = None
) -> DataFrame:
    """Return flattened events that have a customer id and a valid `time_col`, and match the optional filter `only`."""
    identified_events = flatten(events).filter(is_customer())
    return filter_not_null(
        identified_events if only is None else identified_events.filter(only), time_col
    )


def fingerprint() -> Column:
    """Return a 64-bit hash of a flattened event. Spark's hash skips nulls, so null indicators are hashed too."""
    return F.xxhash64(*EVENT_FIELDS, *(F.isnull(name) for name in EVENT_FIELDS))


def distinct_events(flat_events: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per distinct event with its `id` and `columns`, which must be derived from the event's fields.

    The fingerprint is shuffled in place of the long text fields. It only has to distinguish events that
    already match on the id and on all of `columns`.
    """
    return (
        flat_events.select("id", *columns, fingerprint().alias("fingerprint"))
        .distinct()
        .drop("fingerprint")
    )


def dedupe(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the number of `copies` and the lineage metadata of the earliest arrival."""
    flat_events = flatten(events)
    arrival_sort_key = F.struct(
        F.isnull("arrival_time").alias("undated"), "arrival_time", "correlation_id"
    )
    deduped_events = flat_events.groupBy(*EVENT_FIELDS).agg(
        F.count("*").alias("copies"), F.min(arrival_sort_key).alias("first")
    )
    return deduped_events.select(
        *EVENT_FIELDS,
        "copies",
        "first.correlation_id",
        F.col("first.arrival_time").alias("arrived_at"),
    )
