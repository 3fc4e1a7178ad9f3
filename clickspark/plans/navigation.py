"""Queries that analyze page views and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import navigation
from clickspark.plans import sql
from clickspark.sources.captures import read_events

HOME_PAGE = "https://shop.example/"


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return navigation.top_pages(read_events(spark, data_dir))


TOP_PAGES_DAILY_SQL = f"""
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, address))::INT AS place,
       address, count(*) AS views, count(DISTINCT customer_id) AS unique_users
FROM {sql.EVENTS} WHERE address IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_date, address QUALIFY place <= 10
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between each pair of pages."""
    return navigation.transitions(read_events(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT from_address, address AS to_address, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_address) AS share
FROM (SELECT customer_id, address, lag(address) OVER in_order AS from_address
      FROM {sql.CUSTOMER_EVENTS} WHERE address IS NOT NULL
      WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_time, id, address)
      QUALIFY from_address <> address AND event_time <= lag(event_time) OVER in_order + INTERVAL 30 MINUTES)
GROUP BY from_address, address
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the weighted graph of observed transitions."""
    return navigation.page_rank(read_events(spark, data_dir))


PAGE_IMPORTANCE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({PAGE_TRANSITIONS_SQL}),
walks AS (
    SELECT DISTINCT unnest([from_address, to_address]) AS address, 0 AS steps, 1::DOUBLE AS visits FROM links
    UNION ALL
    SELECT to_address, steps + 1, sum(0.85 * share * visits)
    FROM walks JOIN links ON from_address = address WHERE steps < 200 GROUP BY ALL)
SELECT address, sum(visits) / sum(sum(visits)) OVER () AS score FROM walks GROUP BY address
"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in transitions, from the home page to each page."""
    return navigation.click_depth(read_events(spark, data_dir), HOME_PAGE)


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({PAGE_TRANSITIONS_SQL}),
reached(address, depth) USING KEY (address) AS (
    SELECT '{HOME_PAGE}', 0
    UNION ALL
    SELECT DISTINCT to_address, depth + 1 FROM reached JOIN links ON from_address = address
    WHERE to_address NOT IN (SELECT address FROM recurring.reached))
SELECT address, depth
FROM (SELECT DISTINCT address FROM {sql.EVENTS} WHERE address IS NOT NULL) LEFT JOIN reached USING (address)
"""


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching an order from each page within 20 steps."""
    return navigation.order_probability(read_events(spark, data_dir))


PAGE_ORDER_PROBABILITY_SQL = f"""
WITH RECURSIVE views AS MATERIALIZED (
    SELECT address, if(followed, next_address, NULL) AS next_address, followed AND next_address IS NULL AS ordered,
           count(*) OVER (PARTITION BY address) AS views
    FROM (SELECT address, lead(address) OVER in_order AS next_address,
                 coalesce(lead(event_time) OVER in_order <= event_time + INTERVAL 30 MINUTES, false) AS followed
          FROM {sql.DISTINCT_CUSTOMER_EVENTS} WHERE address IS NOT NULL OR type = 'placed_order'
          WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_time, address IS NULL, id, address))
    WHERE address IS NOT NULL),
paths AS (
    SELECT address, views, 1 AS steps, avg(ordered::INT) AS chance FROM views GROUP BY ALL
    UNION ALL
    SELECT views.address, views.views, steps + 1, sum(chance / views.views)
    FROM paths JOIN views ON next_address = paths.address WHERE steps < 20 GROUP BY ALL)
SELECT address, views, sum(chance) AS order_probability FROM paths GROUP BY ALL
"""
