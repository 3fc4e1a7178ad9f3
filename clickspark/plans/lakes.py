"""Queries that write, maintain and read the data lakes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.analytics.topics import audit_delivery, union_topics
from clickspark.functions.headers import (
    CORRELATION_ID,
    ERROR_MESSAGE,
    header_count,
    get_header_text,
)
from clickspark.functions.times import timestamp_literal
from clickspark.jobs import lake as lake_jobs
from clickspark.operators.events import arrival_time, event_time
from clickspark.operators.messages import POSITION_COLUMNS, decode_valid_records
from clickspark.operators.unique_users import latest_per_day
from clickspark.plans import sql
from clickspark.plans.playback import Playback
from clickspark.schemas import ENRICHED_EVENT, ENRICHED_SCHEMA_ID, RAW_SCHEMA_ID
from clickspark.sources.captures import (
    load_catalog,
    read_catalog,
    read_events,
    read_table,
)
from clickspark.sources.lake import Lake
from clickspark.streaming import archive
from clickspark.streaming.flow import Lakes, Topics, start_flow
from clickspark.workspace import create_scratch_paths

# `merge_events_into_lake` seeds its table with arrivals before `STORED_UNTIL` and merges those from `INCOMING_FROM` on.
STORED_UNTIL = datetime(2025, 1, 6, tzinfo=UTC)
INCOMING_FROM = datetime(2025, 1, 4, tzinfo=UTC)

# `stream_schema_rollout` registers the latest raw schema at this time.
ROLLOUT_AT = datetime(2025, 1, 1, tzinfo=UTC)

# `compact_late_events` first compacts arrivals before this time, then loads the rest in two batches split at `STORED_UNTIL`.
COMPACTED_UNTIL = datetime(2024, 12, 30, tzinfo=UTC)

# Event-time range for `read_lake_time_range`.
RANGE_START = datetime(2024, 12, 31, 17, 30, tzinfo=UTC)
RANGE_END = datetime(2025, 1, 2, 14, 15, tzinfo=UTC)


def archive_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream as Avro partitioned by event hour and return the archived records."""
    records, _ = _archive_events(spark, data_dir, "raw_messages", RAW_SCHEMA_ID)
    headers = F.col("headers")
    return records.select(
        *POSITION_COLUMNS,
        "folder",
        "id",
        "type",
        "event.*",
        header_count(headers).alias("header_count"),
        get_header_text(headers, CORRELATION_ID).alias("correlation_id"),
    )


ARCHIVE_RAW_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, {sql.hour_folder(sql.EVENT_TIME)} AS folder, {sql.FIELDS}, channel, quantity,
       coalesce(len(headers), 0)::INT AS header_count, correlation_id
FROM {sql.RAW} WHERE error IS NULL
"""


def audit_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream and check per partition that each message was archived or quarantined exactly once."""
    archived, quarantined = _archive_events(
        spark, data_dir, "raw_messages", RAW_SCHEMA_ID
    )
    return audit_delivery(
        read_table(spark, data_dir, "raw_messages"),
        archived=archived,
        set_aside=quarantined,
    )


AUDIT_RAW_ARCHIVE_SQL = f"""
SELECT msg_partition, count(*) AS messages, count(*) - count(error) AS archived, count(error) AS set_aside,
       0::BIGINT AS lost, 0::BIGINT AS repeated
FROM {sql.RAW} GROUP BY msg_partition
"""


def archive_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the enriched stream by event hour and summarize each lake partition."""
    records, _ = _archive_events(
        spark, data_dir, "enriched_messages", ENRICHED_SCHEMA_ID
    )
    return records.groupBy("folder").agg(
        F.count("*").alias("records"),
        F.count_distinct("event.customer_id").alias("customers"),
        F.count_distinct("metadata.correlation_id").alias("requests"),
        F.max(arrival_time()).alias("last_arrival"),
    )


ARCHIVE_ENRICHED_EVENTS_SQL = f"""
SELECT {sql.hour_folder("event_time")} AS folder, count(*) AS records, count(DISTINCT customer_id) AS customers,
       count(DISTINCT correlation_id) AS requests, max(arrival_time) AS last_arrival
FROM {sql.ENRICHED} GROUP BY ALL
"""


def archive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the dead-letter stream as JSON partitioned by arrival hour and return the archived records."""
    playback = Playback(spark, data_dir)
    source = playback.topic("invalid_messages")
    lake = Lake(spark, playback.path("lake"), "json")
    playback.run(
        lambda options: archive.start_dead_letter_archive(source, lake, options)
    )
    headers = F.col("headers")
    return archive.read_dead_letter_archive(lake).select(
        *POSITION_COLUMNS,
        "folder",
        "payload",
        get_header_text(headers, CORRELATION_ID).alias("correlation_id"),
        get_header_text(headers, ERROR_MESSAGE).alias("error"),
        header_count(headers).alias("header_count"),
    )


ARCHIVE_DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset, {sql.hour_folder(sql.RECORD_TS)} AS folder, decode(msg_value) AS payload,
       {sql.CORRELATION_ID} AS correlation_id, {sql.ERROR_MESSAGE} AS error,
       coalesce(len(headers), 0)::INT AS header_count
FROM invalid_messages
"""


def archive_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unique-user changelog as JSON partitioned by day and return the archived records."""
    playback = Playback(spark, data_dir)
    source = playback.topic("unique_user_messages")
    quarantine = playback.output_topic("unusable")
    lake = Lake(spark, playback.path("lake"), "json")
    playback.run(
        lambda options: archive.start_changelog_archive(
            source, lake, options, quarantine
        )
    )
    return archive.read_changelog_archive(lake).select(
        *POSITION_COLUMNS, "folder", "day_key", "unique_users"
    )


ARCHIVE_UNIQUE_USERS_SQL = f"""
SELECT msg_partition, msg_offset, {sql.hour_folder(sql.parsed_time("day_key"))} AS folder, day_key, unique_users
FROM {sql.UPDATES} WHERE usable
"""


def requests_to_lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the requests and summarize each of the three lakes."""
    catalog = read_catalog(spark, data_dir)
    playback = Playback(spark, data_dir)
    requests = playback.requests()
    topics = Topics.under(spark, playback.path("topics"))
    lakes = Lakes.under(spark, playback.path("lakes"))
    playback.run(
        lambda options: start_flow(requests.stream(), topics, lakes, catalog, options)
    )

    counts_by_lake = {
        "raw": archive.read_event_archive(lakes.raw, catalog[RAW_SCHEMA_ID])
        .groupBy("folder")
        .count(),
        "invalid": archive.read_dead_letter_archive(lakes.invalid)
        .groupBy("folder")
        .count(),
        "unique_users": latest_per_day(
            archive.read_changelog_archive(lakes.unique_users)
        )["day_key", "unique_users"],
    }
    counts = union_topics(
        **{name: df.toDF("bucket", "amount") for name, df in counts_by_lake.items()}
    )
    return counts.select(F.col("source").alias("lake"), "bucket", "amount")


REQUESTS_TO_LAKES_SQL = f"""
WITH elements AS {sql.ELEMENTS}
SELECT 'raw' AS lake, {sql.hour_folder(sql.EVENT_TIME)} AS bucket, count(*) AS amount
FROM elements WHERE error IS NULL GROUP BY 2
UNION ALL
SELECT 'invalid', {sql.hour_folder("received_at")}, count(*) FROM elements WHERE error IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'unique_users', "timestamp"[:10], count(DISTINCT customer_id)
FROM elements WHERE error IS NULL AND customer_id IS NOT NULL GROUP BY 2
"""


def stream_schema_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline before and after registering the latest raw schema; return raw, enriched and invalid records."""
    schema_versions = read_table(spark, data_dir, "schema_versions")
    new_catalog = load_catalog(schema_versions)
    raw_subject, enriched_subject = (
        new_catalog[schema_id].subject
        for schema_id in (RAW_SCHEMA_ID, ENRICHED_SCHEMA_ID)
    )
    catalogs = iter(
        [
            load_catalog(
                schema_versions.filter(
                    F.col("schema_id") != new_catalog[raw_subject].schema_id
                )
            ),
            new_catalog,
        ]
    )
    playback = Playback(spark, data_dir)
    requests = playback.requests(stop_at=ROLLOUT_AT)
    topics = Topics.under(spark, playback.path("topics"))
    lakes = Lakes.under(spark, playback.path("lakes"))
    playback.run(
        lambda options: start_flow(
            requests.stream(),
            topics,
            lakes,
            next(catalogs),
            options,
            raw_subject,
            enriched_subject,
        )
    )

    events = archive.read_event_archive(lakes.raw, new_catalog[raw_subject])
    messages = decode_valid_records(
        topics.enriched.read(), new_catalog.versions(enriched_subject)
    )
    dead_letters = archive.read_dead_letter_archive(lakes.invalid)
    error = get_header_text(F.col("headers"), ERROR_MESSAGE).alias("error")
    outputs = _union_all(
        events.select(
            F.lit("raw_lake").alias("output"),
            "id",
            "event.channel",
            "event.quantity",
            "folder",
        ),
        messages.select(F.lit("enriched").alias("output"), "id", "metadata.schema_id"),
        dead_letters.select(F.lit("invalid_lake").alias("output"), error),
    )
    return outputs.select(
        "output", "id", "schema_id", "channel", "quantity", "folder", "error"
    )


STREAM_SCHEMA_ROLLOUT_SQL = f"""
WITH sent AS (
    SELECT *, received_at >= TIMESTAMP '2025-01-01' AS rolled_out,
           if(rolled_out, {sql.member("event_json", "channel")}, NULL) AS channel_json,
           if(rolled_out, {sql.member("event_json", "quantity")}, NULL) AS quantity_json
    FROM {sql.ELEMENTS}),
judged AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN error
                   WHEN json_type(channel_json) <> 'VARCHAR' THEN 'event.channel: expected string'
                   WHEN json_type(quantity_json) <> 'NULL' AND {sql.json_as("quantity_json", "long")} IS NULL
                   THEN 'event.quantity: expected long' END AS fault
    FROM sent)
SELECT 'raw_lake' AS output, id, NULL::BIGINT AS schema_id,
       coalesce({sql.json_as("channel_json", "string")}, 'web') AS channel,
       {sql.json_as("quantity_json", "long")} AS quantity,
       {sql.hour_folder(sql.EVENT_TIME)} AS folder, NULL::VARCHAR AS error
FROM judged WHERE fault IS NULL
UNION ALL SELECT 'enriched', id, if(rolled_out, 3, 1), NULL, NULL, NULL, NULL FROM judged WHERE fault IS NULL
UNION ALL SELECT 'invalid_lake', NULL, NULL, NULL, NULL, NULL, fault FROM judged WHERE fault IS NOT NULL
"""


def merge_events_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an overlapping batch into a deduplicated event table and return merge counts per event date."""
    events, (path,) = read_events(spark, data_dir), create_scratch_paths(
        spark, "events"
    )
    lake_jobs.create_event_table(
        events.filter(arrival_time() < timestamp_literal(STORED_UNTIL)), path
    )
    # This stays a pre-merge snapshot: a DataFrame's file listing is fixed at creation, and the merge is append-only.
    existing = lake_jobs.read_daily_table(spark, path)

    versions = read_catalog(spark, data_dir).versions(ENRICHED_SCHEMA_ID)
    streamed = decode_valid_records(
        read_table(spark, data_dir, "enriched_messages"), versions, ENRICHED_EVENT
    )
    incoming = events.filter(arrival_time() >= timestamp_literal(INCOMING_FROM)).union(
        streamed.select(events.columns)
    )
    report = lake_jobs.merge_events(incoming, path)
    return _sum_by_date(
        existing.select("event_date", F.lit(1).alias("existing")),
        report,
        lake_jobs.read_daily_table(spark, path).select(
            "event_date", F.lit(1).alias("stored")
        ),
    )


MERGE_EVENTS_INTO_LAKE_SQL = f"""
WITH sightings AS (
    SELECT {sql.FIELDS}, event_date, arrival_time < TIMESTAMP '2025-01-06' AS was_stored,
           arrival_time >= TIMESTAMP '2025-01-04' AS came_in
    FROM {sql.EVENTS} WHERE arrival_time IS NOT NULL
    UNION ALL SELECT {sql.FIELDS}, event_time::DATE, false, true FROM {sql.ENRICHED})
SELECT event_date, count(*) FILTER (known) AS existing, count(*) FILTER (NOT known) AS inserted,
       sum(offers)::BIGINT - inserted AS skipped, count(*) AS stored
FROM (SELECT event_date, bool_or(was_stored) AS known, count(*) FILTER (came_in) AS offers
      FROM sightings GROUP BY {sql.FIELDS}, event_date)
GROUP BY event_date
"""


def compact_event_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored events by hour, compact them into daily files, and summarize each day."""
    (path,) = create_scratch_paths(spark, "daily")
    report = lake_jobs.compact_lake(
        _build_hourly_lake(spark, data_dir), ENRICHED_EVENT.spark_type, path
    )
    totals = _sum_by_date(
        _summarize_compacted_lake(spark, path),
        report.select("event_date", "source_folders"),
    )
    return totals.select(
        "event_date", "records", "customers", "source_folders", "files"
    )


COMPACT_EVENT_LAKE_SQL = f"""
SELECT event_date, count(*) AS records, count(DISTINCT customer_id) AS customers,
       greatest(count(DISTINCT hour(event_time)), 1) AS source_folders, ceil(count(*) / 1000000)::BIGINT AS files
FROM {sql.EVENTS} GROUP BY ALL
"""


def compact_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two late-arriving batches into a compacted lake and report added records and write counts per day."""
    schema = ENRICHED_EVENT.spark_type
    arrived_at = arrival_time()
    events = read_events(spark, data_dir)
    daily_path, hourly_path = create_scratch_paths(spark, "daily", "hourly")
    is_initial = arrived_at.isNull() | (arrived_at < timestamp_literal(COMPACTED_UNTIL))
    initial_report = lake_jobs.compact_lake(
        _build_hourly_lake(spark, data_dir, is_initial), schema, daily_path
    )

    hourly_lake = Lake(spark, hourly_path)
    reports = []
    for in_batch in (
        ~is_initial & (arrived_at < timestamp_literal(STORED_UNTIL)),
        arrived_at >= timestamp_literal(STORED_UNTIL),
    ):
        hourly_lake.write(events.filter(in_batch), event_time())
        reports.append(
            lake_jobs.merge_late_records(hourly_lake, schema, daily_path).withColumn(
                "writes", F.lit(1)
            )
        )
    existing = initial_report.select("event_date", F.col("records").alias("existing"))
    totals = _sum_by_date(
        existing, *reports, _summarize_compacted_lake(spark, daily_path)
    )
    return totals.select(
        "event_date", "existing", "added", "records", "customers", "files", "writes"
    )


COMPACT_LATE_EVENTS_SQL = f"""
SELECT event_date, count(*) - count(batch) AS existing, count(batch) AS added, count(*) AS records,
       count(DISTINCT customer_id) AS customers, ceil(count(*) / 1000000)::BIGINT AS files,
       count(DISTINCT batch) AS writes
FROM (SELECT *, if(arrival_time >= TIMESTAMP '2024-12-30', arrival_time >= TIMESTAMP '2025-01-06', NULL) AS batch
      FROM {sql.EVENTS})
GROUP BY ALL
"""


def hourly_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact arrivals before the cutoff and report which expired hourly partitions can be deleted without data loss."""
    schema, (path,), events = (
        ENRICHED_EVENT.spark_type,
        create_scratch_paths(spark, "daily"),
        read_events(spark, data_dir),
    )
    is_initial = F.coalesce(
        arrival_time() < timestamp_literal(STORED_UNTIL), F.lit(False)
    )
    hourly_lake = _build_hourly_lake(spark, data_dir, is_initial)
    lake_jobs.compact_lake(hourly_lake, schema, path)
    hourly_lake.write(events.filter(~is_initial), event_time())
    return lake_jobs.expiry_report(hourly_lake, schema, path, STORED_UNTIL)


HOURLY_EXPIRY_REPORT_SQL = f"""
SELECT {sql.hour_folder("event_time")} AS folder, count(*) AS records,
       if(max(event_time) < TIMESTAMP '2025-01-06',
          count(*) - count(*) FILTER (arrival_time < TIMESTAMP '2025-01-06'), NULL) AS missing,
       CASE WHEN missing IS NULL THEN 'current' WHEN missing = 0 THEN 'safe' ELSE 'held' END AS outcome
FROM {sql.EVENTS} GROUP BY 1
"""


def read_lake_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored events by hour and read a time range using partition pruning."""
    records = _build_hourly_lake(spark, data_dir).read_range(
        ENRICHED_EVENT.spark_type, event_time(), RANGE_START, RANGE_END
    )
    events = records.withColumn("event_time", event_time())
    return events.select(
        "folder", "event_time", "id", "type", "event.*", "metadata.correlation_id"
    )


READ_LAKE_TIME_RANGE_SQL = f"""
SELECT {sql.hour_folder("event_time")} AS folder, event_time, {sql.FIELDS}, correlation_id
FROM {sql.EVENTS} WHERE event_time >= TIMESTAMP '2024-12-31 17:30:00' AND event_time < TIMESTAMP '2025-01-02 14:15:00'
"""


def _archive_events(
    spark: SparkSession, data_dir: str, table: str, schema_id: int
) -> tuple[DataFrame, DataFrame]:
    """Stream a message table into a lake and return the archived records and quarantined messages."""
    versions = read_catalog(spark, data_dir).versions(schema_id)
    playback = Playback(spark, data_dir)
    source = playback.topic(table)
    quarantine = playback.output_topic("unreadable")
    lake = Lake(spark, playback.path("lake"), "avro")
    playback.run(
        lambda options: archive.start_event_archive(
            source, lake, versions, options, quarantine
        )
    )
    return archive.read_event_archive(lake, versions[-1]), quarantine.read_at_origin()


def _build_hourly_lake(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> Lake:
    lake = Lake(spark, *create_scratch_paths(spark, "hourly"), "avro")
    events = read_events(spark, data_dir)
    lake.write(events if predicate is None else events.filter(predicate), event_time())
    return lake


def _summarize_compacted_lake(spark: SparkSession, path: str) -> DataFrame:
    """Count records, distinct customers and files per event date in a compacted lake."""
    by_date = lake_jobs.read_daily_table(spark, path).groupBy("event_date")
    return by_date.agg(
        F.count("*").alias("records"),
        F.count_distinct("event.customer_id").alias("customers"),
        F.count_if(F.col("_metadata.row_index") == 0).alias("files"),
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _sum_by_date(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum each count column by event date, keeping null dates and treating missing counts as 0."""
    counts = _union_all(*dfs)
    return (
        counts.fillna(0)
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )
