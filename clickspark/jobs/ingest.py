"""Validate incoming events and publish them to the raw topic or the dead-letter topic."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators import ingest
from clickspark.schemas import RecordSchema
from clickspark.sources.inputs import read_event_files
from clickspark.sources.tables import AppendTable
from clickspark.sources.topics import Topic
from clickspark.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineCounts:
    """Counts of accepted, rejected and skipped lines in a set of event files."""

    accepted: int
    rejected: int
    skipped: int


def response_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that stores the response status of each request."""
    return AppendTable(
        spark,
        path,
        "request_id bigint, correlation_id string, status string, message string",
    )


def skipped_line_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of lines that could not be parsed as JSON."""
    return AppendTable(spark, path, "file_name string, skipped_text string")


def ingest_requests(
    requests: DataFrame,
    raw_topic: Topic,
    dead_letter_topic: Topic,
    schema: RecordSchema,
    load: str,
    responses: AppendTable | None = None,
) -> None:
    """Publish each element of the requests as a framed event or as a dead letter.

    Only validation failures produce dead letters. A failed write fails the job, and rerunning it with the
    same `load` writes the missing outputs.
    """
    route_requests(
        ingest.validate_requests(requests, schema),
        raw_topic,
        dead_letter_topic,
        load,
        responses,
    )


def route_requests(
    validated: DataFrame,
    raw_topic: Topic,
    dead_letter_topic: Topic,
    load: str,
    responses: AppendTable | None = None,
) -> None:
    """Write the output of `validate_requests`. Responses are written only after the events are published."""
    with cached(validated):
        raw_topic.publish(ingest.raw_messages(validated, "request_id", "pos"), load)
        dead_letter_topic.publish(
            ingest.dead_letters(validated, "request_id", "pos"), load
        )
        if responses:
            responses.append(ingest.answers(validated), load)


def ingest_event_files(
    spark: SparkSession,
    folder: str,
    raw_topic: Topic,
    dead_letter_topic: Topic,
    schema: RecordSchema,
    load: str,
    skipped_lines: AppendTable | None = None,
) -> LineCounts:
    """Publish events from a folder of JSON Lines files. Lines that are not valid JSON are counted and skipped."""
    return route_lines(
        ingest.validate_lines(read_event_files(spark, folder), schema),
        raw_topic,
        dead_letter_topic,
        load,
        skipped_lines,
    )


def route_lines(
    validated: DataFrame,
    raw_topic: Topic,
    dead_letter_topic: Topic,
    load: str,
    skipped_lines: AppendTable | None = None,
) -> LineCounts:
    """Write the output of `validate_lines` and return the line counts by outcome."""
    with cached(validated):
        raw_topic.publish(ingest.raw_messages(validated, "file_name"), load)
        dead_letter_topic.publish(ingest.dead_letters(validated, "file_name"), load)
        if skipped_lines:
            skipped_lines.append(
                validated.filter(F.isnotnull("skipped_text")).select(
                    "file_name", "skipped_text"
                ),
                load,
            )
        total, rejected, skipped = validated.agg(
            F.count("*"), F.count("error"), F.count("skipped_text")
        ).first()
    counts = LineCounts(total - rejected - skipped, rejected, skipped)
    log.log(
        logging.WARNING if counts.skipped else logging.INFO, "load %s: %s", load, counts
    )
    return counts
