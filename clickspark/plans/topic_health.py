"""Queries that monitor topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.analytics import topics
from clickspark.analytics.quality import delay_percentiles
from clickspark.operators.messages import decode_valid_records
from clickspark.plans import sql
from clickspark.plans.playback import Playback
from clickspark.schemas import ENRICHED_SCHEMA_ID, RAW_SCHEMA_ID
from clickspark.sources.captures import read_catalog, read_table
from clickspark.streaming.monitors import reject_rate_table, start_reject_rate


def schema_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily usage of each schema ID in the raw and enriched topics."""
    messages = topics.union_topics(**_read_topics(spark, data_dir, "raw", "enriched"))
    return topics.schema_usage(messages, read_table(spark, data_dir, "schema_versions"))


SCHEMA_USAGE_DAILY_SQL = f"""
SELECT source, {sql.RECORD_TS}::DATE AS record_date, schema_id, subject, version_no,
       count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
FROM (SELECT *, {sql.FRAME_ID} AS schema_id
      FROM (SELECT 'raw' AS source, * FROM raw_messages UNION ALL SELECT 'enriched', * FROM enriched_messages))
LEFT JOIN schema_versions USING (schema_id)
GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the event topics, which suggest message loss."""
    return topics.offset_gaps(
        topics.union_topics(
            **_read_topics(spark, data_dir, "raw", "invalid", "enriched")
        )
    )


TOPIC_OFFSET_GAPS_SQL = f"""
SELECT source, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER in_order - 1 AS last_missing,
       last_missing - msg_offset AS missing, {sql.RECORD_TS} AS before_ts,
       lead({sql.RECORD_TS}) OVER in_order AS after_ts
FROM (SELECT 'raw' AS source, * FROM raw_messages UNION ALL SELECT 'invalid', * FROM invalid_messages
      UNION ALL SELECT 'enriched', * FROM enriched_messages)
WINDOW in_order AS (PARTITION BY source, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""


def trace_correlation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request's outcome across the raw and dead-letter topics by correlation ID."""
    return topics.trace_requests(**_read_topics(spark, data_dir, "raw", "invalid"))


TRACE_CORRELATION_IDS_SQL = f"""
SELECT correlation_id, count(*) FILTER (NOT dead) AS accepted, count(*) FILTER (dead) AS rejected,
       CASE WHEN rejected = 0 THEN 'accepted' WHEN accepted = 0 THEN 'rejected' ELSE 'mixed' END AS outcome,
       min({sql.RECORD_TS}) AS first_at, max({sql.RECORD_TS}) AS last_at
FROM (SELECT *, {sql.CORRELATION_ID} AS correlation_id
      FROM (SELECT false AS dead, * FROM raw_messages UNION ALL SELECT true, * FROM invalid_messages))
WHERE correlation_id IS NOT NULL GROUP BY correlation_id
"""


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-letter messages by day and rejection reason."""
    return topics.rejection_reasons(read_table(spark, data_dir, "invalid_messages"))


DEAD_LETTER_REASONS_SQL = f"""
SELECT record_date, reason, count(*) AS messages, count(DISTINCT correlation_id) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY record_date) AS share
FROM (SELECT {sql.RECORD_TS}::DATE AS record_date, {sql.CORRELATION_ID} AS correlation_id,
             regexp_replace({sql.ERROR_MESSAGE}, $$'[^']*'$$, '?', 'g') AS reason
      FROM invalid_messages)
GROUP BY record_date, reason
"""


def dead_letter_user_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily customer undercount caused by rejected events."""
    versions = read_catalog(spark, data_dir).versions(RAW_SCHEMA_ID)
    return topics.lost_users(
        **_read_topics(spark, data_dir, "raw", "invalid"), versions=versions
    )


DEAD_LETTER_USER_LOSS_SQL = f"""
WITH shown AS (
    SELECT "timestamp"[:10] AS day_key, customer_id, true AS counted FROM {sql.RAW}
    UNION ALL
    SELECT {sql.json_as("timestamp_json", "string")}[:10],
           coalesce({sql.json_as("customer_id_json", "long")},
                    {sql.json_as(sql.member("event_json", "customer-id"), "long")}), false
    FROM {sql.DEAD_LETTERS})
SELECT day_key, count(DISTINCT customer_id) FILTER (counted) AS counted_users,
       count(DISTINCT customer_id) - counted_users AS lost_users, lost_users / count(DISTINCT customer_id) AS lost_share
FROM shown WHERE day_key IS NOT NULL AND customer_id IS NOT NULL GROUP BY day_key
"""


def falling_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changelog updates that decreased a day's customer count."""
    return topics.find_count_regressions(
        read_table(spark, data_dir, "unique_user_messages")
    )


FALLING_DAILY_COUNTS_SQL = f"""
SELECT decode(msg_key) AS day_key, msg_offset, msg_partition, unique_users, {sql.RECORD_TS} AS updated_at,
       lag(unique_users) OVER (PARTITION BY msg_key ORDER BY msg_offset, msg_partition) AS previous_users
FROM {sql.UPDATES} WHERE usable OR msg_value IS NULL
QUALIFY unique_users < previous_users
"""


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly rejection rate from the raw and dead-letter streams."""
    playback = Playback(spark, data_dir)
    raw_topic = playback.topic("raw_messages")
    invalid_topic = playback.topic("invalid_messages")
    rates_table = reject_rate_table(spark, playback.path("rates"))
    playback.run(
        lambda options: start_reject_rate(
            raw_topic, invalid_topic, rates_table, options
        )
    )
    return rates_table.read()


STREAM_REJECT_RATE_SQL = f"""
SELECT date_trunc('hour', {sql.RECORD_TS}) AS hour_start, count(*) FILTER (NOT dead) AS accepted,
       count(*) FILTER (dead) AS rejected, rejected / count(*) AS reject_rate, reject_rate > 0.25 AS alert
FROM (SELECT false AS dead, record_ts FROM raw_messages UNION ALL SELECT true, record_ts FROM invalid_messages)
GROUP BY 1
"""


def delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles from client to collector and from collector to the enriched topic."""
    versions = read_catalog(spark, data_dir).versions(ENRICHED_SCHEMA_ID)
    reader_schema = versions[-1].only("event.timestamp", "metadata.timestamp")
    return delay_percentiles(
        decode_valid_records(
            read_table(spark, data_dir, "enriched_messages"), versions, reader_schema
        )
    )


def _read_topics(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, f"{name}_messages") for name in names}
