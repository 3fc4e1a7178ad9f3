"""Search, product, cart and order metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.text import search_term, url_host
from clickspark.functions.times import to_micros
from clickspark.operators.events import (
    ADD_TO_CART,
    PAGE_VIEW,
    PLACED_ORDER,
    REMOVE_FROM_CART,
    SEARCH,
    SEARCH_CLICK,
    customer_events,
    distinct_events,
    flatten,
    is_customer,
    is_type,
)
from clickspark.operators.rows import filter_not_null, with_share
from clickspark.operators.similarity import most_similar
from clickspark.operators.timeline import Direction, with_time_slices, with_asof_match
from clickspark.workspace import materialize

_ENGAGEMENT_EVENT_TYPES = {
    "views": PAGE_VIEW,
    "search_clicks": SEARCH_CLICK,
    "cart_adds": ADD_TO_CART,
    "cart_removals": REMOVE_FROM_CART,
}


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count customers per event date at each funnel step: product view, add to cart, order.

    A customer converts if and only if a cart addition falls between their first view and their last
    order of the day, so two aggregations and a join avoid sorting their events.
    """
    keys = ["customer_id", "event_date"]
    event_time = F.col("event_time")

    def get_step_events(condition: Column) -> DataFrame:
        return customer_events(events, only=condition).withColumn(
            "event_date", F.to_date(event_time)
        )

    bounds = materialize(
        get_step_events(
            (is_type(PAGE_VIEW) & F.isnotnull("product")) | is_type(PLACED_ORDER)
        )
        .groupBy(keys)
        .agg(
            F.min(F.when(is_type(PAGE_VIEW), event_time)).alias("first_view"),
            F.max(F.when(is_type(PLACED_ORDER), event_time)).alias("last_order"),
        )
        .filter(F.isnotnull("first_view"))
    )
    cart_adds = (
        get_step_events(is_type(ADD_TO_CART)).select(*keys, "event_time").distinct()
    )
    funnel_flags = (
        cart_adds.join(bounds, keys)
        .filter(event_time >= F.col("first_view"))
        .groupBy(keys)
        .agg(
            F.bool_or(event_time <= F.col("last_order")).alias("ordered"),
            F.lit(True).alias("carted"),
        )
    )
    return (
        bounds.unionByName(funnel_flags, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count("first_view").alias("viewed"),
            F.count_if("carted").alias("carted"),
            F.count_if("ordered").alias("ordered"),
        )
    )


def searches(events: DataFrame) -> DataFrame:
    """Return flattened search and search-click events with a non-null `term`."""
    search_events = flatten(events).filter(
        is_type(SEARCH, SEARCH_CLICK) & F.isnotnull("query")
    )
    return filter_not_null(
        search_events.withColumn("term", search_term(F.col("query"))), "term"
    )


def search_term_quality(events: DataFrame) -> DataFrame:
    """Compute searches, clicks, distinct searchers and the mean reciprocal click position per search term."""
    is_ranked_click = is_type(SEARCH_CLICK) & (F.col("position") >= 1)
    return (
        searches(events)
        .groupBy("term")
        .agg(
            F.count_if(is_type(SEARCH)).alias("searches"),
            F.count_if(is_type(SEARCH_CLICK)).alias("clicks"),
            F.count_distinct(F.when(is_type(SEARCH), F.col("customer_id"))).alias(
                "searchers"
            ),
            F.avg(F.when(is_ranked_click, 1 / F.col("position"))).alias(
                "mean_reciprocal_position"
            ),
        )
    )


def referrer_attribution(
    events: DataFrame, own_host: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count orders by last-touch external referrer within `lookback`. Unattributed orders have a null host."""
    candidates = customer_events(
        events, only=is_type(PLACED_ORDER) | F.col("referrer").contains("://")
    )
    labelled = candidates.withColumns(
        {
            "host": F.nullif(url_host(F.col("referrer")), F.lit(own_host)),
            "order": is_type(PLACED_ORDER),
        }
    )
    deduped = distinct_events(
        labelled.filter(F.col("order") | F.isnotnull("host")),
        "customer_id",
        "event_time",
        "host",
        "order",
    )
    timeline = deduped.groupBy("customer_id", "event_time").agg(
        F.min("host").alias("host"), F.count_if("order").alias("orders")
    )
    orders = _with_nearest_customer_marker(timeline, "host", "before").filter(
        F.col("orders") > 0
    )
    attributed_host = F.when(
        F.col("before.gap_micros") <= to_micros(lookback), F.col("before.mark")
    )
    counts = orders.groupBy(attributed_host.alias("host")).agg(
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return with_share(counts, "orders")


def product_engagement(events: DataFrame) -> DataFrame:
    """Compute views, search clicks, cart changes and the add-to-cart rate among viewers for each product."""
    grouped = (
        flatten(events).filter(F.isnotnull("product")).groupBy("product", "customer_id")
    )
    counts = grouped.agg(
        *(
            F.count_if(is_type(kind)).alias(name)
            for name, kind in _ENGAGEMENT_EVENT_TYPES.items()
        )
    )
    is_viewer = is_customer() & (F.col("views") > 0)
    return counts.groupBy("product").agg(
        *(F.sum(name).alias(name) for name in _ENGAGEMENT_EVENT_TYPES),
        F.count_if(is_viewer).alias("viewers"),
        F.try_divide(
            F.count_if(is_viewer & (F.col("cart_adds") > 0)), F.count_if(is_viewer)
        ).alias("cart_rate"),
    )


def order_baskets(events: DataFrame) -> DataFrame:
    """Reconstruct each order's basket from the net cart changes since the customer's previous order."""
    is_cart_change = is_type(ADD_TO_CART, REMOVE_FROM_CART) & F.isnotnull("product")
    deduped = distinct_events(
        customer_events(events, only=is_cart_change | is_type(PLACED_ORDER)),
        "customer_id",
        "event_time",
        "product",
        F.when(is_type(ADD_TO_CART), 1)
        .when(is_type(REMOVE_FROM_CART), -1)
        .alias("change"),
        F.when(is_type(PLACED_ORDER), F.col("event_time")).alias("ordered_at"),
    )
    deltas = deduped.groupBy("customer_id", "event_time", "product", "ordered_at").agg(
        F.sum("change").alias("change")
    )
    with_next_order = _with_nearest_customer_marker(deltas, "ordered_at", "after")
    return (
        with_next_order.filter(F.isnotnull("change") & F.isnotnull("after"))
        .groupBy("customer_id", F.col("after.mark").alias("ordered_at"), "product")
        .agg(F.sum("change").alias("quantity"))
        .filter(F.col("quantity") > 0)
    )


def related_products(
    events: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the `top_n` most similar products for each product, based on customer overlap."""
    interactions = flatten(events).filter(is_customer() & F.isnotnull("product"))
    audiences = interactions.select(
        F.col("product").alias("item"), F.col("customer_id").alias("member")
    )
    related = most_similar(audiences, top_n, min_shared)
    return related.toDF(
        "product", "place", "related_product", "shared_customers", "similarity"
    )


def _with_nearest_customer_marker(
    df: DataFrame, marker_col: str, direction: Direction
) -> DataFrame:
    # Materialize because the as-of match scans its input three times, and these rows are a small subset of all events.
    sliced = with_time_slices(materialize(df), ["customer_id"], ["event_time"])
    return with_asof_match(sliced, ["customer_id"], "event_time", marker_col, direction)
