"""Queries for audience size and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import audience
from clickspark.plans import sql
from clickspark.sources.captures import read_events
from clickspark.workspace import create_scratch_paths


def unique_users_by_day_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct customers by day and type, with subtotals and a grand total."""
    return audience.users_by_day_and_type(read_events(spark, data_dir))


UNIQUE_USERS_BY_DAY_AND_TYPE_SQL = f"""
SELECT ['day_type', 'day', 'type', 'all'][grouping(day_key, type) + 1] AS level, day_key, type, count(*) AS events,
       count(*) - count(customer_id) AS anonymous_events, count(DISTINCT customer_id) AS unique_users
FROM {sql.EVENTS} GROUP BY CUBE (day_key, type)
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 30-day active customers for each day with activity."""
    return audience.rolling_active_users(read_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, event_date AS active_on FROM {sql.CUSTOMER_EVENTS})
SELECT event_date, count(DISTINCT customer_id) FILTER (active_on = event_date) AS daily_users,
       count(DISTINCT customer_id) FILTER (active_on > event_date - 7) AS weekly_users,
       count(DISTINCT customer_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN active ON active_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date
"""


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each day's active customers into new, returning and reactivated."""
    return audience.new_and_returning_users(read_events(spark, data_dir))


NEW_AND_RETURNING_USERS_SQL = f"""
SELECT arrival_date, count(*) AS active_users, count(*) FILTER (pause IS NULL) AS new_users,
       count(*) FILTER (pause <= 7) AS returning_users, count(*) FILTER (pause > 7) AS revived_users
FROM (SELECT *, arrival_date - lag(arrival_date) OVER (PARTITION BY customer_id ORDER BY arrival_date) AS pause
      FROM (SELECT DISTINCT customer_id, arrival_date FROM {sql.CUSTOMER_ARRIVALS}))
GROUP BY ALL
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return audience.retention_cohorts(read_events(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', arrival_date)::DATE AS week FROM {sql.CUSTOMER_ARRIVALS}),
cohorts AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_after, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""


def period_users_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one compact sketch per day, then estimate weekly, monthly and all-time reach from the sketches alone."""
    sketch_table = audience.sketch_table(
        spark, *create_scratch_paths(spark, "daily-sketches")
    )
    sketch_table.append(
        audience.daily_sketches(read_events(spark, data_dir)), load="history"
    )
    return audience.reach_by_period(sketch_table.read())


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of active customers for each pair of arrival dates."""
    return audience.audience_overlap(
        audience.daily_sketches(read_events(spark, data_dir), "arrival_time")
    )
