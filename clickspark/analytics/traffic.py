"""Traffic reports: hourly anomalies, client breakdowns, IP bursts and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.text import client_name
from clickspark.functions.times import DAY, HOUR, hour_start, period_start, add_interval
from clickspark.operators.events import (
    DEVICE_COLUMNS,
    PLACED_ORDER,
    distinct_events,
    flatten,
    is_type,
)
from clickspark.operators.rows import filter_not_null
from clickspark.operators.timeline import trailing_counts
from clickspark.workspace import materialize

BASELINE_DAYS = 7
KEY_CANDIDATES = ("type", "customer_id", "ip", "product")

# A frequent-items sketch of this size has a count error below 0.05% of the total rows.
_MAX_TRACKED_VALUES = 6000
# Pre-merge sketches in this many groups so that no single task merges the output of every map task.
_MERGE_GROUPS = 64


def hourly_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Flag spikes and drops in zero-filled hourly arrival counts against that hour's median over the prior week."""
    by_hour = filter_not_null(flatten(events), "arrival_time").groupBy(
        hour_start(F.col("arrival_time")).alias("hour_start")
    )
    hourly = materialize(
        by_hour.agg(
            F.count("*").alias("events"),
            F.count_distinct("customer_id").alias("unique_users"),
        )
    )
    bounds = hourly.agg(
        F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour")
    )
    series = generate_hourly_spine(bounds).join(hourly, "hour_start", "left").fillna(0)

    baseline_window = (
        Window.partitionBy(F.hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    history = F.sort_array(F.collect_list("events").over(baseline_window))
    with_baseline = series.withColumn(
        "baseline",
        F.when(F.size(history) == BASELINE_DAYS, history[BASELINE_DAYS // 2]),
    )
    count = F.col("events")
    baseline = F.col("baseline")
    state = F.when(count > factor * baseline, "spike").when(
        factor * count < baseline, "drop"
    )
    return with_baseline.withColumn("state", state.when(baseline.isNotNull(), "normal"))


def generate_hourly_spine(bounds: DataFrame) -> DataFrame:
    """Generate each `hour_start` from `first_hour` through `last_hour`, one day at a time to limit array size."""
    days = bounds.withColumn(
        "day", F.explode(F.sequence("first_hour", "last_hour", F.lit(DAY)))
    )
    last_hour_of_day = F.least(add_interval(F.col("day"), DAY - HOUR), "last_hour")
    return days.select(
        F.explode(F.sequence("day", last_hour_of_day, F.lit(HOUR))).alias("hour_start")
    )


def by_client(events: DataFrame) -> DataFrame:
    """Count events, orders, unparseable timestamps, customers and devices per browser or app."""
    conditions = {
        "events": F.lit(True),
        "orders": is_type(PLACED_ORDER),
        "bad_times": F.isnull("event_time"),
    }
    grouped = flatten(events).groupBy(*DEVICE_COLUMNS, "customer_id")
    counts = grouped.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.groupBy(client_name(F.col("user_agent")).alias("client")).agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(*DEVICE_COLUMNS).alias("devices"),
    )


def burst_ips(
    events: DataFrame,
    min_events: int = 30,
    window_size: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find IPs that sent at least `min_events` distinct events within `window_size`, with their peak counts.

    A burst overlaps at most two tumbling windows of that size, so one holds at least half of its events.
    A cheap count per window therefore prunes nearly all IPs before any sorting.
    """
    timestamped = filter_not_null(flatten(events), "event_time")
    window_counts = timestamped.groupBy(
        "ip", period_start(F.col("event_time"), window_size)
    ).count()
    candidate_ips = materialize(
        window_counts.filter(2 * F.col("count") >= min_events).select("ip").distinct()
    )
    deduped = materialize(
        distinct_events(
            timestamped.join(candidate_ips, "ip", "left_semi"),
            "ip",
            "event_time",
            "customer_id",
        )
    )

    peak = F.min(F.struct((-F.col("trailing")).alias("negated"), "event_time"))
    peaks = (
        trailing_counts(deduped, ["ip"], "event_time", window_size)
        .groupBy("ip")
        .agg(
            (-peak["negated"]).alias("peak_events"), peak["event_time"].alias("peak_at")
        )
        .filter(F.col("peak_events") >= min_events)
    )
    totals = deduped.groupBy("ip").agg(
        F.count("*").alias("events"), F.count_distinct("customer_id").alias("customers")
    )
    return peaks.join(totals, "ip")


def find_hot_keys(
    events: DataFrame, fields: Sequence[str] = KEY_CANDIDATES, min_share: float = 0.0045
) -> DataFrame:
    """Estimate which values of `fields` occur in at least `min_share` of rows, in one pass with fixed memory."""

    def call_top_k(
        operation: str, column: Column, size: int = _MAX_TRACKED_VALUES
    ) -> Column:
        return F.call_function(f"approx_top_k_{operation}", column, F.lit(size))

    salted = flatten(events).select(
        *fields, (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    partial_sketches = salted.groupBy("group").agg(
        F.count("*").alias("rows"),
        *(
            call_top_k("accumulate", F.col(name).cast("string")).alias(name)
            for name in fields
        ),
    )
    top_items = call_top_k(
        "estimate", call_top_k("combine", F.col("sketch")), int(1 / min_share) + 1
    )
    estimates = (
        partial_sketches.unpivot("rows", list(fields), "field", "sketch")
        .groupBy("field")
        .agg(F.sum("rows").alias("rows"), top_items.alias("leaders"))
        .select("rows", "field", F.inline("leaders"))
    )
    return estimates.filter(
        F.isnotnull("item") & (F.col("count") >= min_share * F.col("rows"))
    ).select(
        "field",
        F.col("item").alias("field_value"),
        F.col("count").alias("approx_events"),
    )
