"""Page popularity and navigation graph analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.analytics.sessions import SESSION_GAP
from clickspark.functions.times import add_interval
from clickspark.operators import propagation
from clickspark.operators.events import (
    PLACED_ORDER,
    customer_events,
    distinct_events,
    flatten,
    is_page_view,
    is_type,
)
from clickspark.operators.rows import (
    filter_not_null,
    join_totals,
    top_per_group,
    with_share,
)
from clickspark.operators.timeline import with_time_slices, with_next_row
from clickspark.workspace import materialize


def top_pages(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most viewed pages per event date, with distinct customer counts."""
    views = filter_not_null(flatten(events).filter(is_page_view()), "event_time")
    counts = views.groupBy(F.to_date("event_time").alias("event_date"), "address").agg(
        F.count("*").alias("views"),
        F.count_distinct("customer_id").alias("unique_users"),
    )
    ranked = top_per_group(
        counts, ["event_date"], [F.desc("views"), F.asc("address")], top_n
    )
    return ranked.select("event_date", "place", "address", "views", "unique_users")


def moves(events: DataFrame) -> DataFrame:
    """Return one row per customer transition between two different pages within the session gap."""
    order_cols = ["event_time", "id", "address"]
    views = (
        customer_events(events, only=is_page_view())
        .select("customer_id", *order_cols)
        .distinct()
    )
    return (
        _with_next_action(views, order_cols)
        .filter(F.col("next.address") != F.col("address"))
        .select(
            "customer_id",
            F.col("address").alias("source"),
            F.col("next.address").alias("target"),
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Count transitions and customers per navigation edge, with its share of the source page's transitions."""
    by_edge = moves(events).groupBy(
        F.col("source").alias("from_address"), F.col("target").alias("to_address")
    )
    counts = by_edge.agg(
        F.count("*").alias("moves"), F.count_distinct("customer_id").alias("customers")
    )
    return with_share(counts, "moves", within=["from_address"])


def page_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each page's PageRank, with edges weighted by observed transition probabilities."""
    counts = moves(events).groupBy("source", "target").agg(F.count("*").alias("moves"))
    edges = with_share(counts, "moves", within=["source"]).withColumnRenamed(
        "share", "weight"
    )
    return propagation.compute_pagerank(edges, damping, tolerance).toDF(
        "address", "score"
    )


def click_depth(events: DataFrame, home: str) -> DataFrame:
    """Compute each viewed page's shortest distance from `home` over observed transitions; null if unreachable."""
    nodes = (
        flatten(events)
        .filter(is_page_view())
        .select(F.col("address").alias("node"))
        .distinct()
    )
    edges = moves(events).select("source", "target").distinct()
    return propagation.shortest_path_lengths(edges, nodes, home).toDF(
        "address", "depth"
    )


def order_probability(events: DataFrame, max_steps: int = 20) -> DataFrame:
    """Estimate the probability of reaching an order from each page within `max_steps`, using a Markov chain."""
    candidates = customer_events(events, only=is_page_view() | is_type(PLACED_ORDER))
    actions = distinct_events(
        candidates,
        "customer_id",
        "event_time",
        is_type(PLACED_ORDER).alias("order"),
        "address",
    )
    views = _with_next_action(actions, ["event_time", "order", "id", "address"]).filter(
        ~F.col("order")
    )
    # Reverse the edges so that probability propagates from the next page back to the viewed page.
    outcomes = materialize(
        views.groupBy(
            F.col("address").alias("target"), F.col("next.address").alias("source")
        ).agg(F.count("*").alias("times"), F.count_if("next.order").alias("orders"))
    )
    page_totals = outcomes.groupBy("target").agg(
        F.sum("times").alias("views"), F.sum("orders").alias("orders")
    )
    edges = join_totals(outcomes.filter(F.isnotnull("source")), page_totals, ["target"])
    probabilities = propagation.propagate_linear(
        edges.withColumn("weight", F.col("times") / F.col("views")),
        page_totals.select(
            F.col("target").alias("node"),
            (F.col("orders") / F.col("views")).alias("own"),
            F.lit(0.0).alias("value"),
        ),
        max_steps,
    )
    view_counts = page_totals.select(F.col("target").alias("address"), "views")
    return view_counts.join(
        probabilities.toDF("address", "order_probability"), "address"
    )


def _with_next_action(actions: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the customer's `next` action, or null if there is none within the session gap."""
    with_next = with_next_row(
        with_time_slices(actions, ["customer_id"], order_cols),
        ["customer_id"],
        order_cols,
    )
    in_session = F.col("next.event_time") <= add_interval(
        F.col("event_time"), SESSION_GAP
    )
    return with_next.withColumn("next", F.when(in_session, F.col("next")))
