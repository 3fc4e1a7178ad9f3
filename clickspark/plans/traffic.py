"""Queries that analyze traffic volume and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import traffic
from clickspark.plans import sql
from clickspark.sources.captures import read_events


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series of event arrivals and flag spikes and outages."""
    return traffic.hourly_anomalies(read_events(spark, data_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH arrivals AS (SELECT date_trunc('hour', arrival_time) AS hour_start, id, customer_id FROM {sql.EVENTS}),
series AS (
    SELECT hour_start, count(id) AS events, count(DISTINCT customer_id) AS unique_users
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM arrivals)
    LEFT JOIN arrivals USING (hour_start) GROUP BY ALL)
SELECT *, CASE WHEN events > 3 * baseline THEN 'spike' WHEN 3 * events < baseline THEN 'drop'
               WHEN baseline IS NOT NULL THEN 'normal' END AS state
FROM (SELECT *, if(count(*) OVER last_week = 7, median(events) OVER last_week, NULL)::BIGINT AS baseline FROM series
      WINDOW last_week AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""


def traffic_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, customers, orders and invalid timestamps per browser or app."""
    return traffic.by_client(read_events(spark, data_dir))


TRAFFIC_BY_CLIENT_SQL = f"""
SELECT {sql.lower("trim(split_part(user_agent, '/', 1), ' ')")} AS client, count(*) AS events,
       count(*) FILTER (type = 'placed_order') AS orders, count(*) - count(event_time) AS bad_times,
       count(DISTINCT customer_id) AS customers, count(DISTINCT (ip, user_agent)) AS devices
FROM {sql.EVENTS} GROUP BY ALL
"""


def burst_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that sent at least 30 distinct events within a minute."""
    return traffic.burst_ips(read_events(spark, data_dir))


BURST_IPS_SQL = f"""
SELECT ip, max(recent) AS peak_events, first(event_time ORDER BY recent DESC, event_time) AS peak_at,
       count(*) AS events, count(DISTINCT customer_id) AS customers
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS recent
      FROM (SELECT DISTINCT {sql.FIELDS}, event_time FROM {sql.EVENTS} WHERE event_time IS NOT NULL))
GROUP BY ip HAVING peak_events >= 30
"""


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency values of candidate message keys that would cause partition skew in a topic."""
    return traffic.find_hot_keys(read_events(spark, data_dir))
