"""Collector jobs that ingest requests or event files and publish framed events and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickspark.jobs.ingest import route_lines, route_requests
from clickspark.operators.ingest import validate_lines, validate_requests
from clickspark.schemas import RecordSchema
from clickspark.sources.tables import AppendTable
from clickspark.sources.topics import Topic
from clickspark.streaming.runtime import StreamingJob, StreamOptions, start_batches


def start_collector(
    requests: DataFrame,
    raw_topic: Topic,
    invalid_topic: Topic,
    schema: RecordSchema,
    options: StreamOptions,
    responses: AppendTable | None = None,
) -> StreamingJob:
    """Validate a stream of requests and route their events. Each micro-batch is parsed once for all sinks."""

    def route_batch(validated: DataFrame, load: str) -> None:
        route_requests(validated, raw_topic, invalid_topic, load, responses)

    return start_batches(validate_requests(requests, schema), route_batch, options)


def start_file_collector(
    lines: DataFrame,
    raw_topic: Topic,
    invalid_topic: Topic,
    schema: RecordSchema,
    options: StreamOptions,
    skipped_lines: AppendTable | None = None,
) -> StreamingJob:
    """Validate and route the lines of event files as the files arrive."""

    def route_batch(validated: DataFrame, load: str) -> None:
        route_lines(validated, raw_topic, invalid_topic, load, skipped_lines)

    return start_batches(validate_lines(lines, schema), route_batch, options)
