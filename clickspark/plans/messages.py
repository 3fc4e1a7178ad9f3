"""Queries that decode, enrich and route event topic messages."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.analytics.topics import union_topics
from clickspark.functions.headers import ERROR_MESSAGE, get_header_text
from clickspark.functions.times import timestamp_literal
from clickspark.jobs import messages as jobs
from clickspark.operators.messages import (
    POSITION_COLUMNS,
    decode_messages,
    headers_by_name,
    decode_valid_records,
)
from clickspark.operators.unique_users import COUNTED_FIELDS
from clickspark.plans import sql
from clickspark.plans.playback import Playback
from clickspark.schemas import ENRICHED_SCHEMA_ID, RAW_SCHEMA_ID
from clickspark.sources.captures import read_catalog, read_events, read_table
from clickspark.sources.topics import FolderTopic
from clickspark.streaming.enrichment import (
    start_deduplication,
    start_enrichment,
    start_mirror,
)
from clickspark.streaming.runtime import start_query
from clickspark.streaming.typed import typed_stream
from clickspark.workspace import materialize, create_scratch_paths

# Time at which the new consumer in `stream_start_at_latest` subscribes to its topic.
CONSUMER_START = datetime(2025, 1, 1, tzinfo=UTC)

_ENRICHED_COLUMNS = (
    *POSITION_COLUMNS,
    "id",
    "type",
    "event.*",
    "metadata.correlation_id",
    "metadata.timestamp AS record_time",
    "metadata.schema_id",
)


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message to the latest schema version, returning the typed event or its decoding error."""
    versions = read_catalog(spark, data_dir).versions(RAW_SCHEMA_ID)
    decoded = decode_messages(read_table(spark, data_dir, "raw_messages"), versions)
    return decoded.select(
        *POSITION_COLUMNS,
        "error",
        "schema_id",
        "record.id",
        "record.type",
        "record.event.*",
    )


DECODE_RAW_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, error, schema_id, {sql.FIELDS}, channel, quantity FROM {sql.RAW}
"""


def encode_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored events to the enriched topic and return the serialized values."""
    topic = FolderTopic(spark, *create_scratch_paths(spark, "enriched"))
    schema = read_catalog(spark, data_dir)[ENRICHED_SCHEMA_ID]
    jobs.republish_events(read_events(spark, data_dir), topic, schema, load="refill")
    return topic.read("id bigint, correlation_id string").select(
        "id",
        "correlation_id",
        F.hex("msg_value").alias("value_hex"),
        F.octet_length("msg_value").alias("value_bytes"),
    )


ENCODE_ENRICHED_EVENTS_SQL = f"""
SELECT *, (len(value_hex) // 2)::INT AS value_bytes
FROM (SELECT id, correlation_id, {sql.framed_hex(2, sql.ENRICHED_FIELD_TYPES)} AS value_hex FROM {sql.EVENTS})
"""


def stream_enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw stream and return each message's published value or, if quarantined, its error."""
    catalog = read_catalog(spark, data_dir)
    schemas = catalog.versions(RAW_SCHEMA_ID), catalog[ENRICHED_SCHEMA_ID]
    playback = Playback(spark, data_dir)
    raw = playback.topic("raw_messages")
    enriched = playback.output_topic("enriched")
    failed = playback.output_topic("failed")
    playback.run(
        lambda options: start_enrichment(raw, enriched, failed, *schemas, options)
    )

    published = enriched.read_at_origin().select(
        *POSITION_COLUMNS, F.hex("msg_value").alias("value_hex")
    )
    quarantined = failed.read_at_origin().select(
        *POSITION_COLUMNS,
        get_header_text(F.col("headers"), ERROR_MESSAGE).alias("error"),
    )
    return quarantined.unionByName(published, allowMissingColumns=True)


STREAM_ENRICH_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, failure AS error,
       if(failure IS NULL, {sql.framed_hex(2, sql.ENRICHED_FIELD_TYPES)}, NULL) AS value_hex
FROM {sql.RAW}
"""


def backfill_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a typed table of enriched events from the stored raw messages, running twice to show idempotency."""
    catalog = read_catalog(spark, data_dir)
    versions = catalog.versions(RAW_SCHEMA_ID)
    target_schema = catalog[ENRICHED_SCHEMA_ID]
    events_path, failures_path = create_scratch_paths(spark, "events", "failures")
    events = jobs.enriched_table(spark, events_path, target_schema)
    failures = jobs.failure_table(spark, failures_path)
    for _ in range(2):
        jobs.backfill_enriched(
            read_table(spark, data_dir, "raw_messages"),
            versions,
            target_schema,
            events,
            failures,
        )
    return events.read().selectExpr(*_ENRICHED_COLUMNS)


BACKFILL_ENRICHED_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, {sql.FIELDS}, correlation_id, record_time, schema_id
FROM {sql.RAW} WHERE failure IS NULL
"""


def stream_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all fields with SQL from a streaming view whose columns are resolved from the enriched schema ID."""
    return _select_from_stream(spark, data_dir, _ENRICHED_COLUMNS)


STREAM_TYPED_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, {sql.FIELDS}, correlation_id, record_time, schema_id FROM {sql.ENRICHED}
"""


def stream_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select with SQL from a streaming view that declares only the customer ID and event timestamp string."""
    return _select_from_stream(
        spark, data_dir, (*POSITION_COLUMNS, "event.*"), COUNTED_FIELDS
    )


STREAM_DECLARED_COLUMNS_SQL = (
    f'SELECT msg_partition, msg_offset, customer_id, "timestamp" FROM {sql.ENRICHED}'
)


def stream_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw topic from the latest offsets and count skipped and consumed messages per partition.

    The backlog exists before the first run. The remaining messages arrive in two batches, each between runs.
    """
    messages = read_table(spark, data_dir, "raw_messages")
    offset = F.col("msg_offset")
    backlog_end = F.max(
        F.when(F.col("record_ts") < timestamp_literal(CONSUMER_START), offset)
    )
    midpoint = F.coalesce(backlog_end, F.min(offset)) / 2 + F.max(offset) / 2
    offset_bounds = materialize(
        messages.groupBy("msg_partition").agg(
            backlog_end.alias("end"), midpoint.alias("halfway")
        )
    )
    batch_index = (
        F.when(offset <= F.col("end"), 0)
        .when(offset <= F.col("halfway"), 1)
        .otherwise(2)
    )
    batched = messages.join(offset_bounds, "msg_partition").select(
        *messages.columns, batch_index.alias("part")
    )

    playback = Playback(spark, data_dir)
    source = playback.topic("raw_messages", batched)
    output = playback.output_topic("consumed")
    playback.run(
        lambda options: start_mirror(
            source, output, replace(options, from_latest=True)
        ),
        runs=3,
    )

    backlog = batched.filter(F.col("part") == 0).select("msg_partition")
    combined = backlog.unionByName(
        output.read_at_origin().select(*POSITION_COLUMNS), allowMissingColumns=True
    )
    return combined.groupBy("msg_partition").agg(
        F.count_if(offset.isNull()).alias("skipped"),
        F.count(offset).alias("consumed"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )


STREAM_START_AT_LATEST_SQL = f"""
SELECT msg_partition, count(*) FILTER (old) AS skipped, count(*) FILTER (NOT old) AS consumed,
       min(msg_offset) FILTER (NOT old) AS first_offset, max(msg_offset) FILTER (NOT old) AS last_offset
FROM (SELECT *, bool_or({sql.RECORD_TS} < TIMESTAMP '2025-01-01')
                    OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC) AS old
      FROM raw_messages)
GROUP BY ALL
"""


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the enriched stream and return the emitted events."""
    versions = read_catalog(spark, data_dir).versions(ENRICHED_SCHEMA_ID)
    playback = Playback(spark, data_dir)
    source = playback.topic("enriched_messages")
    output = playback.output_topic("distinct")
    playback.run(lambda options: start_deduplication(source, output, versions, options))
    return decode_valid_records(output.read(), versions).select(
        "id", "type", "event.*", "metadata.correlation_id"
    )


def decode_message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the headers of accepted and rejected messages into one row per message and header name."""
    raw, invalid = (
        read_table(spark, data_dir, name)
        for name in ("raw_messages", "invalid_messages")
    )
    headers = headers_by_name(union_topics(raw=raw, invalid=invalid))
    return headers.select(
        "source", *POSITION_COLUMNS, "header_name", "header_value", "entries"
    )


DECODE_MESSAGE_HEADERS_SQL = """
SELECT source, msg_partition, msg_offset, entry.key AS header_name,
       decode(last(entry.value ORDER BY place)) AS header_value, count(*)::INT AS entries
FROM (SELECT *, unnest(headers) AS entry, generate_subscripts(headers, 1) AS place
      FROM (SELECT 'raw' AS source, * FROM raw_messages UNION ALL SELECT 'invalid', * FROM invalid_messages))
GROUP BY ALL
"""


def quarantine_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw messages that cannot be enriched and return one row per resulting header entry."""
    versions = read_catalog(spark, data_dir).versions(RAW_SCHEMA_ID)
    quarantine = FolderTopic(spark, *create_scratch_paths(spark, "quarantine"))
    jobs.quarantine_messages(
        read_table(spark, data_dir, "raw_messages"), versions, quarantine, load="sweep"
    )
    entries = quarantine.read_at_origin().select(
        "*", F.posexplode("headers").alias("pos", "entry")
    )
    return entries.select(
        *POSITION_COLUMNS,
        "pos",
        F.col("entry.key").alias("header_name"),
        F.col("entry.value").cast("string").alias("header_value"),
        F.hex("msg_value").alias("value_hex"),
    )


QUARANTINE_RAW_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, (generate_subscripts(entries, 1) - 1)::INT AS pos,
       unnest(entries).key AS header_name, decode(unnest(entries).value) AS header_value, hex(msg_value) AS value_hex
FROM (SELECT *, list_append(headers, {{'key': 'X-Error-Message', 'value': encode(failure)}}) AS entries
      FROM {sql.RAW} WHERE failure IS NOT NULL)
"""


def upgrade_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the raw topic to its latest schema version and return the serialized values."""
    versions = read_catalog(spark, data_dir).versions(RAW_SCHEMA_ID)
    upgraded, quarantine = (
        FolderTopic(spark, path)
        for path in create_scratch_paths(spark, "upgraded", "unreadable")
    )
    jobs.upgrade_messages(
        read_table(spark, data_dir, "raw_messages"),
        versions,
        upgraded,
        quarantine,
        load="upgrade",
    )
    published = upgraded.read_at_origin("from_schema_id bigint")
    return published.select(
        *POSITION_COLUMNS, "from_schema_id", F.hex("msg_value").alias("value_hex")
    )


UPGRADE_RAW_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, schema_id AS from_schema_id, {sql.framed_hex(3, sql.NEXT_RAW_FIELD_TYPES)} AS value_hex
FROM {sql.RAW} WHERE error IS NULL
"""


def _select_from_stream(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...],
    fields: tuple[str, ...] = (),
) -> DataFrame:
    playback = Playback(spark, data_dir)
    messages = playback.topic("enriched_messages").stream(playback.path("checkpoint"))
    view_name = f"enriched_events_{uuid.uuid4().hex}"
    output_path = playback.path("selected")
    with typed_stream(
        view_name, messages, read_catalog(spark, data_dir), ENRICHED_SCHEMA_ID, fields
    ):
        selected = spark.sql(f"SELECT {', '.join(columns)} FROM {view_name}")
        writer = selected.writeStream.format("parquet").option("path", output_path)
        playback.run(lambda options: start_query(writer, options))
    return spark.read.schema(selected.schema).parquet(output_path)
