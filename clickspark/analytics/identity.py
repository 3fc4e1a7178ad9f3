"""Identity resolution based on shared devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.times import DAY, to_micros
from clickspark.operators.components import connected_components
from clickspark.operators.events import DEVICE_COLUMNS, flatten, is_customer
from clickspark.operators.rows import filter_not_null, join_totals
from clickspark.operators.timeline import with_time_slices, with_asof_match
from clickspark.workspace import materialize


def stitch_anonymous(events: DataFrame, reach: timedelta = DAY) -> DataFrame:
    """Match each anonymous event to the customer who used the same device nearest in time, within `reach`."""
    flat_events = flatten(events)
    join_keys = [*DEVICE_COLUMNS, "event_time"]
    # Deduplicate before the as-of match so that duplicate events cannot skew a single time slice.
    device_activity = (
        filter_not_null(flat_events, "event_time")
        .select(*join_keys, "customer_id")
        .distinct()
    )
    sliced = with_time_slices(device_activity, DEVICE_COLUMNS, ["event_time"])
    candidates = with_asof_match(
        sliced, DEVICE_COLUMNS, "event_time", "customer_id", "before", "after"
    )
    matches = (
        candidates.filter(~is_customer())
        .select(*join_keys, F.least("before", "after").alias("match"))
        .filter(F.col("match.gap_micros") <= to_micros(reach))
    )
    stitched = (
        flat_events.filter(~is_customer())
        .select("id", *join_keys)
        .join(matches, join_keys, "left")
    )
    return stitched.select(
        "id",
        *join_keys,
        F.col("match.mark").alias("matched_customer_id"),
        "match.gap_micros",
    )


def identity_clusters(events: DataFrame) -> DataFrame:
    """Assign each customer to a cluster of accounts transitively linked by shared devices."""
    has_device = (F.col("ip") != "") & (F.col("user_agent") != "")
    identified = flatten(events).filter(is_customer())
    customer_devices = materialize(
        identified.select(
            "customer_id", F.when(has_device, F.struct(*DEVICE_COLUMNS)).alias("device")
        ).distinct()
    )

    # Linking a device's customers to one representative connects them with one edge each instead of all pairs.
    owners = (
        customer_devices.filter(F.isnotnull("device"))
        .groupBy("device")
        .agg(F.min("customer_id").alias("owner"))
    )
    with_owner = materialize(
        join_totals(customer_devices, owners, ["device"], "left").drop("device")
    )
    edges = (
        with_owner.filter(F.col("customer_id") != F.col("owner"))
        .toDF("a", "b")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    customers = with_owner.groupBy("customer_id").agg(
        F.count_if(F.col("owner") == F.col("customer_id")).alias("devices")
    )
    assignments = customers.join(components, "customer_id", "left")
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "customer_id"))
    )
    clusters = assignments.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        F.count("*").alias("cluster_customers"),
        F.sum("devices").alias("cluster_devices"),
    )
    return join_totals(assignments, clusters, ["component"]).drop(
        "component", "devices"
    )
