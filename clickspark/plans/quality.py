"""Data quality queries for the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import quality
from clickspark.operators.events import dedupe
from clickspark.plans import sql
from clickspark.sources.captures import read_events


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored events, keeping the lineage of each event's earliest arrival."""
    return dedupe(read_events(spark, data_dir))


DEDUPE_EVENTS_SQL = f"""
SELECT {sql.FIELDS}, count(*) OVER copies AS copies, correlation_id, arrival_time AS arrived_at
FROM {sql.EVENTS}
WINDOW copies AS (PARTITION BY {sql.FIELDS})
QUALIFY row_number() OVER (copies ORDER BY arrival_time NULLS LAST, correlation_id) = 1
"""


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by multiple distinct events."""
    return quality.find_id_conflicts(read_events(spark, data_dir))


EVENT_ID_CONFLICTS_SQL = """
SELECT id, count(DISTINCT (type, event)) AS variants, count(*) AS row_count,
       count(DISTINCT event.customer_id) AS customers, count(DISTINCT metadata.correlation_id) AS requests
FROM latest_events GROUP BY id HAVING variants > 1
"""


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event lateness per arrival date."""
    return quality.lateness_distribution(read_events(spark, data_dir))


EVENT_LATENESS_SQL = f"""
SELECT arrival_date,
       CASE WHEN event_time IS NULL THEN 'no_time' WHEN arrival_time < event_time THEN 'early'
            WHEN arrival_time < event_time + INTERVAL 60 SECONDS THEN 'minute'
            WHEN arrival_time < event_time + INTERVAL 1 HOUR THEN 'hour'
            WHEN arrival_time < event_time + INTERVAL 24 HOURS THEN 'day'
            WHEN arrival_time < event_time + INTERVAL 7 DAYS THEN 'week' ELSE 'older' END AS band,
       count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
FROM {sql.EVENTS} WHERE arrival_time IS NOT NULL GROUP BY 1, 2
"""


def reconcile_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile unique-user counts by day key against counts from the lake's UTC date partitions."""
    return quality.reconcile_daily_users(read_events(spark, data_dir))


RECONCILE_DAY_KEYS_SQL = f"""
WITH keyed AS (SELECT DISTINCT day_key AS day_text, customer_id FROM {sql.EVENTS} WHERE customer_id IS NOT NULL),
dated AS (SELECT DISTINCT strftime(event_date, '%Y-%m-%d') AS day_text, customer_id FROM {sql.CUSTOMER_EVENTS})
SELECT day_text, count(keyed.customer_id) AS key_users, count(dated.customer_id) AS lake_users,
       count(*) - lake_users AS key_only, count(*) - key_users AS lake_only
FROM keyed FULL JOIN dated USING (day_text, customer_id) GROUP BY 1
"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in each optional field per event type."""
    return quality.field_completeness(read_events(spark, data_dir))


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT type, '{name}' AS field, count(*) AS events, count(*) - count(event.{name}) AS null_count,
           count(*) FILTER (event.{name}::VARCHAR = '') AS empty_count, count(DISTINCT event.{name}) AS distinct_values
    FROM latest_events GROUP BY type
    """ for name in ("customer_id", "page", "query", "product", "referrer", "position"))
