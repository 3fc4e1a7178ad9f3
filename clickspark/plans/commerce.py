"""Queries for searches, products, carts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import commerce
from clickspark.plans import sql
from clickspark.plans.playback import Playback
from clickspark.schemas import ENRICHED_SCHEMA_ID
from clickspark.sources.captures import read_catalog, read_events
from clickspark.streaming.monitors import start_trending_products, get_trending_table
from clickspark.streaming.visits import AbandonedCarts

SHOP_HOST = "shop.example"


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day at each successive funnel stage: product view, add to cart, order."""
    return commerce.conversion_funnel(read_events(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (type = 'page_view' AND product IS NOT NULL)
                  OVER (PARTITION BY customer_id, event_date) AS viewed_at
    FROM {sql.CUSTOMER_EVENTS}),
carted AS (
    SELECT *, min(event_time) FILTER (type = 'add_to_cart' AND event_time >= viewed_at)
                  OVER (PARTITION BY customer_id, event_date) AS carted_at
    FROM viewed WHERE viewed_at IS NOT NULL)
SELECT event_date, count(DISTINCT customer_id) AS viewed,
       count(DISTINCT customer_id) FILTER (carted_at IS NOT NULL) AS carted,
       count(DISTINCT customer_id) FILTER (type = 'placed_order' AND event_time >= carted_at) AS ordered
FROM carted GROUP BY event_date
"""


def search_term_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume, clicks and the mean reciprocal rank of clicks for each search term."""
    return commerce.search_term_quality(read_events(spark, data_dir))


SEARCH_TERM_QUALITY_SQL = rf"""
SELECT trim(regexp_replace({sql.lower("query")}, '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
       count(*) FILTER (type = 'search') AS searches, count(*) FILTER (type = 'search_click') AS clicks,
       count(DISTINCT customer_id) FILTER (type = 'search') AS searchers,
       avg(1 / "position") FILTER (type = 'search_click' AND "position" >= 1) AS mean_reciprocal_position
FROM {sql.EVENTS} WHERE type IN ('search', 'search_click') AND term <> '' GROUP BY 1
"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the customer's most recent external referrer (last-touch attribution)."""
    return commerce.referrer_attribution(read_events(spark, data_dir), SHOP_HOST)


REFERRER_ATTRIBUTION_SQL = f"""
WITH activity AS (
    SELECT *, {sql.lower("regexp_extract(referrer, '://([^/?#:]*)', 1)")} AS site FROM {sql.DISTINCT_CUSTOMER_EVENTS})
SELECT host, count(*) AS orders, count(DISTINCT customer_id) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT customer_id,
             (SELECT site FROM activity
              WHERE customer_id = placed.customer_id AND site NOT IN ('', '{SHOP_HOST}')
                AND event_time BETWEEN placed.event_time - INTERVAL 7 DAYS AND placed.event_time
              ORDER BY event_time DESC, site LIMIT 1) AS host
      FROM activity AS placed WHERE type = 'placed_order')
GROUP BY host
"""


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, search clicks and cart changes per product."""
    return commerce.product_engagement(read_events(spark, data_dir))


PRODUCT_ENGAGEMENT_SQL = f"""
SELECT product, count(*) FILTER (type = 'page_view') AS views, count(*) FILTER (type = 'search_click') AS search_clicks,
       count(*) FILTER (type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (type = 'remove_from_cart') AS cart_removals,
       count(DISTINCT customer_id) FILTER (type = 'page_view') AS viewers,
       count(DISTINCT customer_id) FILTER (type = 'page_view' AND carted) / nullif(viewers, 0) AS cart_rate
FROM (SELECT *, bool_or(type = 'add_to_cart') OVER (PARTITION BY product, customer_id) AS carted
      FROM {sql.EVENTS} WHERE product IS NOT NULL)
GROUP BY product
"""


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each order's line items from the preceding cart events."""
    return commerce.order_baskets(read_events(spark, data_dir))


ORDER_BASKETS_SQL = f"""
WITH activity AS {sql.DISTINCT_CUSTOMER_EVENTS}
SELECT cart.customer_id, ordered_at, product, sum(if(type = 'add_to_cart', 1, -1))::BIGINT AS quantity
FROM activity AS cart
ASOF JOIN (SELECT DISTINCT customer_id, event_time AS ordered_at FROM activity WHERE type = 'placed_order') AS placed
  ON cart.customer_id = placed.customer_id AND event_time <= ordered_at
WHERE type IN ('add_to_cart', 'remove_from_cart') AND product IS NOT NULL
GROUP BY ALL HAVING quantity > 0
"""


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five related products by Jaccard similarity of their audiences."""
    return commerce.related_products(read_events(spark, data_dir))


RELATED_PRODUCTS_SQL = """
WITH audiences AS (
    SELECT event.product, event.customer_id, count(*) OVER (PARTITION BY event.product) AS size
    FROM latest_events WHERE event.product IS NOT NULL AND event.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY similarity DESC, related_product))::INT AS place,
       related_product, shared_customers, similarity
FROM (SELECT one.product, other.product AS related_product, count(*) AS shared_customers,
             count(*) / (one.size + other.size - count(*)) AS similarity
      FROM audiences AS one JOIN audiences AS other USING (customer_id) WHERE one.product <> other.product
      GROUP BY one.product, other.product, one.size, other.size HAVING count(*) >= 2)
QUALIFY place <= 5
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the top three products by event count per one-hour sliding window and return the final rankings."""
    schema_versions = read_catalog(spark, data_dir).versions(ENRICHED_SCHEMA_ID)
    playback = Playback(spark, data_dir)
    source = playback.topic("enriched_messages")
    rankings = get_trending_table(spark, playback.path("rankings"))
    playback.run(
        lambda options: start_trending_products(
            source, rankings, schema_versions, options
        )
    )
    return rankings.read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
SELECT period_start, (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product))::INT AS place,
       product, count(*) AS events
FROM (SELECT product,
             time_bucket(INTERVAL 15 MINUTES, {sql.RECORD_TS}) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
      FROM {sql.ENRICHED} WHERE product IS NOT NULL)
GROUP BY period_start, product QUALIFY place <= 3
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cart additions with no order within an hour from the event stream and return the final table."""
    playback = Playback(spark, data_dir)
    events = playback.events(*AbandonedCarts.FIELDS)
    carts = AbandonedCarts(spark, playback.path("carts"))
    playback.run(lambda options: carts.follow(events.stream(), options))
    return carts.read()


STREAM_ABANDONED_CARTS_SQL = f"""
WITH activity AS {sql.CUSTOMER_EVENTS}
SELECT DISTINCT customer_id, product, event_time AS added_at FROM activity AS added
WHERE type = 'add_to_cart' AND product IS NOT NULL AND NOT EXISTS (
    FROM activity WHERE type = 'placed_order' AND customer_id = added.customer_id
     AND event_time BETWEEN added.event_time AND added.event_time + INTERVAL 60 MINUTES)
"""
