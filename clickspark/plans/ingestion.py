"""Queries for the ingestion of requests, event files and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.analytics import requests as request_reports
from clickspark.analytics.topics import union_topics
from clickspark.functions.headers import CORRELATION_ID, ERROR_MESSAGE, get_header_text
from clickspark.jobs import ingest as ingest_jobs
from clickspark.jobs import messages as message_jobs
from clickspark.operators import ingest
from clickspark.operators.messages import POSITION_COLUMNS, decode_messages
from clickspark.operators.repair import INVALID, NOT_JSON, REPLAYED
from clickspark.operators.rows import repartition_small_input
from clickspark.operators.unique_users import count_daily_users
from clickspark.plans import sql
from clickspark.plans.playback import Playback
from clickspark.schemas import RAW_SCHEMA_ID, RecordSchema
from clickspark.sources.captures import read_catalog, read_table
from clickspark.sources.inputs import read_event_files, write_event_files
from clickspark.sources.topics import FolderTopic
from clickspark.streaming.collector import start_collector, start_file_collector
from clickspark.workspace import create_scratch_paths


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request element as a framed event or a dead letter and return the messages from both topics."""
    requests, schema = _read_requests_and_schema(spark, data_dir)
    raw_topic, invalid_topic = (
        FolderTopic(spark, path)
        for path in create_scratch_paths(spark, "raw", "invalid")
    )
    ingest_jobs.ingest_requests(
        requests, raw_topic, invalid_topic, schema, load="requests"
    )
    return _format_routed_messages(
        raw_topic, invalid_topic, "request_id bigint, pos int"
    ).select(
        "request_id", "pos", "correlation_id", "route", "error", "value_hex", "payload"
    )


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector and return each request's response with its accepted and rejected counts."""
    schema = read_catalog(spark, data_dir)[RAW_SCHEMA_ID]
    playback = Playback(spark, data_dir)
    requests = playback.requests()
    raw_topic = playback.output_topic("raw")
    invalid_topic = playback.output_topic("invalid")
    responses = ingest_jobs.response_table(spark, playback.path("answers"))
    playback.run(
        lambda options: start_collector(
            requests.stream(), raw_topic, invalid_topic, schema, options, responses
        )
    )

    messages = union_topics(
        accepted=raw_topic.read("request_id bigint"),
        rejected=invalid_topic.read("request_id bigint"),
    )
    counts = messages.groupBy("request_id").agg(
        *(
            F.count_if(F.col("source") == name).alias(name)
            for name in ("accepted", "rejected")
        )
    )
    return (
        responses.read()
        .drop("correlation_id")
        .join(counts, "request_id", "left")
        .fillna(0)
    )


STREAM_INGEST_REQUESTS_SQL = f"""
SELECT request_id, if(elements IS NULL, 'error', 'OK') AS status,
       if(elements IS NULL, 'Payload must be a JSON array.', NULL) AS message,
       coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected
FROM {sql.BATCHES}
LEFT JOIN (SELECT request_id, count(*) - count(error) AS accepted, count(error) AS rejected
           FROM {sql.ELEMENTS} GROUP BY ALL) USING (request_id)
"""


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the captured event files to a directory, ingest them and return each line's outcome."""
    schema = read_catalog(spark, data_dir)[RAW_SCHEMA_ID]
    input_dir, raw_path, invalid_path, skipped_path = create_scratch_paths(
        spark, "files", "raw", "invalid", "skipped"
    )
    raw_topic = FolderTopic(spark, raw_path)
    invalid_topic = FolderTopic(spark, invalid_path)
    skipped_table = ingest_jobs.skipped_line_table(spark, skipped_path)
    write_event_files(read_table(spark, data_dir, "event_lines"), input_dir)
    ingest_jobs.ingest_event_files(
        spark, input_dir, raw_topic, invalid_topic, schema, "files", skipped_table
    )

    routed_df = _format_routed_messages(
        raw_topic, invalid_topic, "file_name string"
    ).withColumnRenamed("error", "fault")
    published_df = decode_messages(routed_df, [schema], schema.only("id")).select(
        "file_name", "route", "record.id", F.col("fault").alias("error"), "value_hex"
    )
    skipped_df = skipped_table.read().select(
        "file_name", F.lit("skipped").alias("route")
    )
    return published_df.unionByName(skipped_df, allowMissingColumns=True)


INGEST_EVENT_FILES_SQL = f"""
SELECT file_name, CASE WHEN element IS NULL THEN 'skipped' WHEN error IS NULL THEN 'raw' ELSE 'invalid' END AS route,
       if(route = 'raw', id, NULL) AS id, error,
       if(route = 'raw', {sql.framed_hex(1, sql.RAW_FIELD_TYPES)}, NULL) AS value_hex
FROM {sql.validated(sql.members(f"(SELECT file_name, {sql.strict_json('line_text')} AS element FROM event_lines)"))}
"""


def stream_ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured event files as they arrive in a directory and return each line's outcome."""
    schema = read_catalog(spark, data_dir)[RAW_SCHEMA_ID]
    playback = Playback(spark, data_dir)
    lines = read_event_files(spark, playback.event_files(), streaming=True)
    raw_topic = playback.output_topic("raw")
    invalid_topic = playback.output_topic("invalid")
    skipped_table = ingest_jobs.skipped_line_table(spark, playback.path("skipped"))
    playback.run(
        lambda options: start_file_collector(
            lines, raw_topic, invalid_topic, schema, options, skipped_table
        )
    )

    published_df = _format_routed_messages(
        raw_topic, invalid_topic, "file_name string"
    ).select("file_name", "route", "error", "value_hex", "payload")
    skipped_df = skipped_table.read().select(
        "file_name", F.lit("skipped").alias("route")
    )
    return published_df.unionByName(skipped_df, allowMissingColumns=True).withColumn(
        "file_name", F.url_decode("file_name")
    )


def conform_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events from all requests as a typed table."""
    events = ingest.valid_events(*_read_requests_and_schema(spark, data_dir))
    return events.select("request_id", "pos", "received_at", "id", "type", "event.*")


CONFORM_REQUEST_EVENTS_SQL = f"""
SELECT request_id, pos, received_at, {sql.FIELDS} FROM {sql.ELEMENTS} WHERE error IS NULL
"""


def request_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily distinct customers directly from requests. The streaming pipeline must match these counts."""
    return count_daily_users(
        ingest.valid_events(*_read_requests_and_schema(spark, data_dir))
    )


REQUEST_DAILY_UNIQUE_USERS_SQL = f"""
SELECT "timestamp"[:10] AS day_key, count(DISTINCT customer_id) AS unique_users
FROM {sql.ELEMENTS} WHERE error IS NULL AND customer_id IS NOT NULL GROUP BY ALL
"""


def collector_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refused requests, empty requests and requests with invalid events per hour."""
    return request_reports.collector_health(*_read_requests_and_schema(spark, data_dir))


COLLECTOR_HEALTH_HOURLY_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (elements IS NULL) AS refused, count(*) FILTER (len(elements) = 0) AS empty,
       count(*) FILTER (rejected > 0) AS with_rejects, sum(accepted)::BIGINT AS valid_events,
       sum(rejected)::BIGINT AS invalid_events, max(len(elements))::INT AS largest_batch
FROM {sql.BATCHES} JOIN ({STREAM_INGEST_REQUESTS_SQL}) USING (request_id) GROUP BY ALL
"""


def validation_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each schema violation per day to show which client fix would recover the most events."""
    return request_reports.violation_counts(*_read_requests_and_schema(spark, data_dir))


VALIDATION_FAULT_COUNTS_SQL = f"""
SELECT received_at::DATE AS received_date, fault, count(*) AS elements,
       count(*) FILTER (len(faults) = 1) AS only_fault, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, received_at, faults, unnest(faults) AS fault FROM {sql.ELEMENTS}) GROUP BY ALL
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in client payloads to detect schema drift."""
    return request_reports.schema_drift(*_read_requests_and_schema(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT request_id, pos, received_at, unnest(['$', 'event']) AS parent, unnest([element, event_json]) AS object
    FROM {sql.ELEMENTS}),
entries AS (
    SELECT objects.parent, entry.key AS field, entry.value, received_at
    FROM objects, json_each(object) AS entry WHERE json_type(object) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, pos, objects.parent, entry.key ORDER BY entry.id DESC) = 1)
SELECT parent, field,
       CASE WHEN {sql.json_as("value", "long")} IS NOT NULL THEN 'long'
            WHEN json_type(value) IN ('UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END AS json_type,
       if(parent = '$', field IN ('id', 'type', 'event'), field IN {list(sql.RAW_FIELD_TYPES)[2:]}) AS declared,
       count(*) AS occurrences, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM entries GROUP BY ALL
"""


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results for all request elements under the current and latest raw schema versions."""
    requests, current_schema = _read_requests_and_schema(spark, data_dir)
    latest_schema = read_catalog(spark, data_dir).versions(RAW_SCHEMA_ID)[-1]
    return request_reports.schema_change_impact(requests, current_schema, latest_schema)


SCHEMA_CHANGE_IMPACT_SQL = f"""
SELECT error AS current_error,
       CASE WHEN error IS NOT NULL THEN error WHEN json_type(channel) <> 'VARCHAR' THEN 'event.channel: expected string'
            WHEN json_type(quantity) <> 'NULL' AND {sql.json_as("quantity", "long")} IS NULL
            THEN 'event.quantity: expected long' END AS candidate_error,
       count(*) AS elements, count(DISTINCT request_id) AS requests
FROM (SELECT *, {sql.member("event_json", "channel")} AS channel, {sql.member("event_json", "quantity")} AS quantity
      FROM {sql.ELEMENTS})
GROUP BY ALL
"""


def resent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request bodies that clients sent more than once."""
    return request_reports.find_duplicate_requests(
        read_table(spark, data_dir, "collect_requests")
    )


RESENT_REQUESTS_SQL = f"""
SELECT first(request_id ORDER BY received_at, request_id) AS first_request_id, count(*) AS sends,
       min({sql.RECEIVED_AT}) AS first_at, max({sql.RECEIVED_AT}) AS last_at
FROM collect_requests WHERE body <> '' GROUP BY body HAVING sends > 1
"""


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters, republish those that pass validation and read each outcome from the two output topics."""
    schema = read_catalog(spark, data_dir)[RAW_SCHEMA_ID]
    *topic_paths, ledger_path = create_scratch_paths(
        spark, "raw", "still-invalid", "ledger"
    )
    raw_topic, invalid_topic = (FolderTopic(spark, path) for path in topic_paths)
    dead_letters = repartition_small_input(
        read_table(spark, data_dir, "invalid_messages"), *POSITION_COLUMNS
    )
    message_jobs.replay_dead_letters(
        dead_letters,
        schema,
        raw_topic,
        invalid_topic,
        message_jobs.replay_ledger(spark, ledger_path),
    )

    is_replayed = F.col("source") == "raw"
    error_message = get_header_text(F.col("headers"), ERROR_MESSAGE)
    return union_topics(
        raw=raw_topic.read_at_origin(), remaining=invalid_topic.read_at_origin()
    ).select(
        *POSITION_COLUMNS,
        F.when(is_replayed, REPLAYED)
        .when(error_message == NOT_JSON, NOT_JSON)
        .otherwise(INVALID)
        .alias("outcome"),
        get_header_text(F.col("headers"), CORRELATION_ID).alias("correlation_id"),
        F.nullif(error_message, F.lit(NOT_JSON)).alias("error"),
        F.when(is_replayed, F.hex("msg_value")).alias("value_hex"),
    )


def _unquote_integer_sql(column: str) -> str:
    digits = f"regexp_extract({sql.json_as(column, 'string')}, '^-?[0-9]+$')"
    return f"coalesce(to_json(try_cast({digits} AS BIGINT)), {column}) AS {column}"


_REPAIRED_SQL = f"""(
    SELECT * REPLACE ({_unquote_integer_sql("id_json")}, {_unquote_integer_sql("customer_id_json")},
                      {_unquote_integer_sql("product_json")}, {_unquote_integer_sql("position_json")})
    FROM (SELECT * REPLACE (coalesce(user_agent_json, {sql.member("event_json", "user-agent")}) AS user_agent_json,
                            coalesce(customer_id_json, {sql.member("event_json", "customer-id")}) AS customer_id_json)
          FROM {sql.DEAD_LETTERS}))"""

REPLAY_DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN element IS NULL THEN 'not_json' WHEN error IS NULL THEN 'replayed' ELSE 'invalid' END AS outcome,
       {sql.CORRELATION_ID} AS correlation_id, error,
       if(outcome = 'replayed', {sql.framed_hex(1, sql.RAW_FIELD_TYPES)}, NULL) AS value_hex
FROM {sql.validated(_REPAIRED_SQL)}
"""


def _read_requests_and_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordSchema]:
    requests = repartition_small_input(
        read_table(spark, data_dir, "collect_requests"), "request_id"
    )
    return requests, read_catalog(spark, data_dir)[RAW_SCHEMA_ID]


def _format_routed_messages(
    raw_topic: FolderTopic, invalid_topic: FolderTopic, origin_schema: str
) -> DataFrame:
    """Union the raw and invalid topics and format their headers and values as readable columns."""
    messages = union_topics(
        raw=raw_topic.read(origin_schema), invalid=invalid_topic.read(origin_schema)
    ).withColumnRenamed("source", "route")
    is_accepted = F.col("route") == "raw"
    return messages.withColumns(
        {
            "correlation_id": get_header_text(F.col("headers"), CORRELATION_ID),
            "error": get_header_text(F.col("headers"), ERROR_MESSAGE),
            "value_hex": F.when(is_accepted, F.hex("msg_value")),
            "payload": F.when(~is_accepted, F.col("msg_value").cast("string")),
        }
    )
