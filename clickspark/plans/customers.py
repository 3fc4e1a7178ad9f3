"""Queries for customer-level activity, sessionization and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import identity, sessions
from clickspark.jobs.incremental import CustomerActivity
from clickspark.plans import sql
from clickspark.plans.playback import Playback, daily_loads
from clickspark.sources.captures import read_events
from clickspark.streaming.visits import LiveSessions
from clickspark.workspace import create_scratch_paths


def _with_sessions_sql(source: str) -> str:
    return f"""(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS session_no
    FROM (SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
          FROM {source} WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_time)))"""


def upsert_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremental loads into a table with one row per customer and return the table."""
    activity = CustomerActivity(spark, *create_scratch_paths(spark, "customers"))
    for load_id, events in daily_loads(read_events(spark, data_dir), activity.FIELDS):
        activity.apply(events, load_id)
    return activity.read()


UPSERT_CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS events, count(*) FILTER (type = 'placed_order') AS orders,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(address ORDER BY event_time, id, address)
           FILTER (address IS NOT NULL AND event_time IS NOT NULL) AS last_address
FROM {sql.EVENTS} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event from an identified customer to a session."""
    return sessions.sessionize(read_events(spark, data_dir))


SESSIONIZE_EVENTS_SQL = f"""
SELECT customer_id, id, event_time, session_no,
       min(event_time) OVER (PARTITION BY customer_id, session_no) AS session_start
FROM {_with_sessions_sql(sql.CUSTOMER_EVENTS)}
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream, merging sessions as late events arrive, and return the final table."""
    playback = Playback(spark, data_dir)
    events = playback.events(*LiveSessions.FIELDS)
    session_table = LiveSessions(spark, playback.path("sessions"))
    playback.run(lambda options: session_table.follow(events.stream(), options))
    return session_table.read()


STREAM_SESSIONS_SQL = f"""
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (type = 'placed_order') AS orders
FROM {_with_sessions_sql(sql.CUSTOMER_EVENTS)} GROUP BY customer_id, session_no
"""


def landing_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, bounces, conversions and mean session duration per landing page."""
    return sessions.landing_pages(read_events(spark, data_dir))


LANDING_PAGE_OUTCOMES_SQL = f"""
SELECT address, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (ordered) AS with_order, avg(micros) / 1e6 AS mean_seconds
FROM (SELECT first(address ORDER BY event_time, id, address) FILTER (address IS NOT NULL) AS address,
             count(*) AS events, bool_or(type = 'placed_order') AS ordered,
             epoch_us(max(event_time)) - epoch_us(min(event_time)) AS micros
      FROM {_with_sessions_sql(sql.DISTINCT_CUSTOMER_EVENTS)} GROUP BY customer_id, session_no)
WHERE address IS NOT NULL GROUP BY address
"""


def stitch_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each anonymous event to the customer signed in on the same device at the nearest time."""
    return identity.stitch_anonymous(read_events(spark, data_dir))


STITCH_ANONYMOUS_EVENTS_SQL = f"""
WITH flat AS {sql.EVENTS}
SELECT own.id, own.ip, own.user_agent, own.event_time, matched_customer_id, gap_micros
FROM flat AS own LEFT JOIN LATERAL (
    SELECT customer_id AS matched_customer_id, abs(epoch_us(event_time) - epoch_us(own.event_time)) AS gap_micros
    FROM flat WHERE customer_id IS NOT NULL AND ip = own.ip AND user_agent = own.user_agent
      AND event_time BETWEEN own.event_time - INTERVAL 24 HOURS AND own.event_time + INTERVAL 24 HOURS
    ORDER BY 2, 1 LIMIT 1) ON true
WHERE own.customer_id IS NULL
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts into connected components linked by shared devices."""
    return identity.identity_clusters(read_events(spark, data_dir))


IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT event.customer_id,
           if(event.ip <> '' AND event.user_agent <> '', [event.ip, event.user_agent], NULL) AS device
    FROM latest_events WHERE event.customer_id IS NOT NULL),
reach AS (
    SELECT customer_id, customer_id AS origin FROM uses
    UNION
    SELECT neighbour.customer_id, origin
    FROM reach JOIN uses USING (customer_id) JOIN uses AS neighbour ON neighbour.device = uses.device
    WHERE neighbour.customer_id > origin),
placed AS (SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
SELECT customer_id, cluster_id, cluster_customers, cluster_devices
FROM placed JOIN (SELECT cluster_id, count(DISTINCT customer_id) AS cluster_customers,
                         count(DISTINCT device) AS cluster_devices
                  FROM placed JOIN uses USING (customer_id) GROUP BY ALL) USING (cluster_id)
"""
