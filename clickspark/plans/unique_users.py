"""Batch, incremental and streaming queries that count distinct customers per day or hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.jobs.incremental import DailyUserCounts
from clickspark.operators.messages import POSITION_COLUMNS
from clickspark.operators.unique_users import (
    count_daily_users,
    estimate_daily_users,
    latest_per_day,
)
from clickspark.plans import sql
from clickspark.plans.playback import Playback, daily_loads
from clickspark.schemas import ENRICHED_SCHEMA_ID
from clickspark.sources.captures import read_catalog, read_events
from clickspark.sources.tables import AppendTable
from clickspark.streaming import unique_users as live
from clickspark.workspace import create_scratch_paths


def daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily distinct customer counts from the stored events."""
    return count_daily_users(read_events(spark, data_dir))


DAILY_UNIQUE_USERS_SQL = """
SELECT left(event.timestamp, 10) AS day_key, count(DISTINCT event.customer_id) AS unique_users
FROM latest_events WHERE event.customer_id IS NOT NULL GROUP BY ALL
"""


def daily_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct customer counts from the stored events, using bounded memory per day."""
    estimates = estimate_daily_users(read_events(spark, data_dir))
    return estimates.select("day_key", F.col("unique_users").alias("approx_users"))


def stream_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts from the enriched stream and return each day's latest published update."""
    updates = _latest_updates(spark, data_dir, approximate=False)
    return updates.select(
        "day_key", F.col("update.UNIQUE_USERS").alias("unique_users"), "message"
    )


STREAM_DAILY_UNIQUE_USERS_SQL = f"""
SELECT day_key, count(DISTINCT customer_id) AS unique_users,
       json_object('TIMESTAMP', day_key, 'UNIQUE_USERS', unique_users)::VARCHAR AS message
FROM {sql.ENRICHED} WHERE customer_id IS NOT NULL GROUP BY day_key
"""


def stream_daily_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts with bounded state and return each day's latest published estimate."""
    updates = _latest_updates(spark, data_dir, approximate=True)
    return updates.select("day_key", "update.EVENTS", "update.UNIQUE_USERS").toDF(
        "day_key", "events", "approx_users"
    )


def upsert_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily count changelog into a stored table and return its contents."""
    playback = Playback(spark, data_dir)
    changelog = playback.topic("unique_user_messages")
    table = live.CurrentDailyCounts(spark, playback.path("counts"))
    playback.run(lambda options: table.follow(changelog, options))
    return table.read().select("day_key", "unique_users", "msg_offset", "updated_at")


UPSERT_UNIQUE_USERS_SQL = f"""
SELECT decode(msg_key) AS day_key, unique_users, msg_offset, {sql.RECORD_TS} AS updated_at
FROM {sql.UPDATES} WHERE usable OR msg_value IS NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, msg_partition DESC) = 1 AND usable
"""


def incremental_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily counts from incremental loads and return each count's history by arrival date."""
    counts = DailyUserCounts(spark, *create_scratch_paths(spark, "daily-users"))
    for load, events in daily_loads(read_events(spark, data_dir), counts.FIELDS):
        counts.apply(events, load)
    return counts.history.read()


INCREMENTAL_DAILY_UNIQUE_USERS_SQL = f"""
SELECT day_key, arrival_date, count(*) AS added,
       (sum(count(*)) OVER (PARTITION BY day_key ORDER BY arrival_date))::BIGINT AS unique_users
FROM (SELECT day_key, customer_id, min(arrival_date) AS arrival_date FROM {sql.CUSTOMER_ARRIVALS} GROUP BY ALL)
GROUP BY day_key, arrival_date
"""


def stream_hourly_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final streaming counts of distinct customers per event-time hour, with one day of allowed lateness."""
    playback = Playback(spark, data_dir)
    events = playback.events()
    counts = live.get_hourly_count_table(spark, playback.path("counts"))
    late_events = AppendTable(spark, playback.path("late"), events.columns)
    playback.run(
        lambda options: live.start_hourly_counts(
            events.stream(), counts, late_events, options
        )
    )
    return counts.read()


STREAM_HOURLY_UNIQUE_USERS_SQL = f"""
SELECT hour_start, count(DISTINCT customer_id) FILTER (NOT late) AS unique_users, count(*) FILTER (late) AS late_events
FROM (SELECT customer_id, date_trunc('hour', event_time) AS hour_start,
             arrival_time > hour_start + INTERVAL 25 HOURS AS late
      FROM {sql.CUSTOMER_EVENTS} WHERE arrival_time IS NOT NULL)
GROUP BY ALL
"""


def _latest_updates(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    versions = read_catalog(spark, data_dir).versions(ENRICHED_SCHEMA_ID)
    playback = Playback(spark, data_dir)
    source = playback.topic("enriched_messages")
    changelog = playback.output_topic("unique-users")
    playback.run(
        lambda options: live.start_daily_counts(
            source, changelog, versions, options, approximate
        )
    )
    updates = changelog.read().select(
        F.col("msg_key").cast("string").alias("day_key"),
        *POSITION_COLUMNS,
        F.col("msg_value").cast("string").alias("message"),
    )
    return latest_per_day(updates).withColumn(
        "update", F.from_json("message", "EVENTS bigint, UNIQUE_USERS bigint")
    )
