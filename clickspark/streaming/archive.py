"""Streaming jobs that archive topics to the hourly partitioned data lake.

Every record retains its source partition and offset. Files are closed after each micro-batch, so the
trigger interval also bounds how long a file stays open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickspark.functions.headers import TEXT_HEADERS_TYPE, decode_headers
from clickspark.functions.times import parse_time
from clickspark.operators.messages import (
    POSITION_COLUMNS,
    check_messages,
    decode_valid_records,
    set_aside,
)
from clickspark.operators.unique_users import CHANGELOG_SCHEMA, parse_changelog
from clickspark.schemas import RecordSchema
from clickspark.sources.lake import Lake
from clickspark.sources.tables import to_struct_type
from clickspark.sources.topics import Topic
from clickspark.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    start_batches,
    start_query,
    starting_job,
)

FILE_INTERVAL = timedelta(seconds=120)

_POSITION_COLUMNS = "msg_partition int, msg_offset bigint"
_ENVELOPE_COLUMNS = (
    f"{_POSITION_COLUMNS}, record_ts timestamp, headers {TEXT_HEADERS_TYPE}"
)


def start_event_archive(
    source: Topic,
    lake: Lake,
    schema_versions: Sequence[RecordSchema],
    options: StreamOptions,
    quarantine: Topic | None = None,
    time_field: str = "event.timestamp",
) -> StreamingJob:
    """Archive framed events and their headers in the latest schema version, partitioned by `time_field`."""
    messages = options.subscribe(source)
    records = decode_valid_records(messages, schema_versions).withColumn(
        "headers", decode_headers(F.col("headers"))
    )
    with starting_job() as job:
        job.add(
            _start_lake_writer(records, parse_time(F.col(time_field)), lake, options)
        )
        if quarantine:
            job.add(
                _start_quarantine(
                    check_messages(messages, schema_versions), quarantine, options
                )
            )
    return job


def event_archive_columns(schema: RecordSchema) -> StructType:
    """Return the event archive schema: the message envelope followed by the record's fields."""
    return StructType([*to_struct_type(_ENVELOPE_COLUMNS), *schema.spark_type])


def read_event_archive(lake: Lake, schema: RecordSchema) -> DataFrame:
    """Read archived events, filling in defaults for required fields that older files lack."""
    records = lake.read(event_archive_columns(schema))
    for path, field in schema.leaves():
        if field.default is not None and not field.nullable:
            column, _, subpath = path.partition(".")
            filled = F.coalesce(path, F.lit(field.default))
            records = records.withColumn(
                column, F.col(column).withField(subpath, filled) if subpath else filled
            )
    return records


def start_dead_letter_archive(
    source: Topic, lake: Lake, options: StreamOptions
) -> StreamingJob:
    """Archive dead letters unparsed, partitioned by record timestamp because their payloads cannot be trusted."""
    dead_letters = options.subscribe(source).select(
        *POSITION_COLUMNS,
        "record_ts",
        decode_headers(F.col("headers")).alias("headers"),
        F.col("msg_value").cast("string").alias("payload"),
    )
    return _start_lake_writer(dead_letters, F.col("record_ts"), lake, options)


def read_dead_letter_archive(lake: Lake) -> DataFrame:
    """Read archived dead letters."""
    return lake.read(f"{_ENVELOPE_COLUMNS}, payload string")


def start_changelog_archive(
    source: Topic, lake: Lake, options: StreamOptions, quarantine: Topic | None = None
) -> StreamingJob:
    """Archive every daily count update, partitioned by the day it applies to."""
    updates = parse_changelog(options.subscribe(source))
    records = updates.filter(F.isnull("error")).select(*POSITION_COLUMNS, "record.*")
    with starting_job() as job:
        job.add(
            _start_lake_writer(records, parse_time(F.col("TIMESTAMP")), lake, options)
        )
        if quarantine:
            job.add(_start_quarantine(updates, quarantine, options))
    return job


def read_changelog_archive(lake: Lake) -> DataFrame:
    """Read archived updates as `day_key` and `unique_users`. Use each day's latest update, not their sum."""
    updates = lake.read(
        StructType([*to_struct_type(_POSITION_COLUMNS), *CHANGELOG_SCHEMA.spark_type])
    )
    return updates.withColumnsRenamed(
        {"TIMESTAMP": "day_key", "UNIQUE_USERS": "unique_users"}
    )


def _start_lake_writer(
    records: DataFrame, time_col: Column, lake: Lake, options: StreamOptions
) -> StreamingJob:
    return start_query(
        lake.stream_writer(records, time_col),
        _with_default_interval(options).child("lake"),
    )


def _start_quarantine(
    validated: DataFrame, topic: Topic, options: StreamOptions
) -> StreamingJob:
    return start_batches(
        set_aside(validated),
        topic.publish,
        _with_default_interval(options).child("set-aside"),
    )


def _with_default_interval(options: StreamOptions) -> StreamOptions:
    return replace(options, interval=options.interval or FILE_INTERVAL)
