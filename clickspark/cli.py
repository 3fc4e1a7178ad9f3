"""Command-line interface with one subcommand per job.

A command's options are derived from its function's parameters. A `Topic` is passed as a directory or as
`kafka://host:port/name`, the `SchemaCatalog` via `--schemas`, and `StreamOptions` via a few shared flags.
Commands that accept `--schema-id` also accept `--subject`, which selects the latest version of a subject instead.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from clickspark.functions.times import HOUR
from clickspark.jobs import incremental
from clickspark.jobs import ingest as ingest_jobs
from clickspark.jobs import lake as lake_jobs
from clickspark.jobs import messages as message_jobs
from clickspark.operators.events import event_time
from clickspark.plans import named_queries
from clickspark.schemas import (
    ENRICHED_EVENT,
    ENRICHED_SCHEMA_ID,
    RAW_SCHEMA_ID,
    STANDARD_CATALOG,
    SchemaCatalog,
)
from clickspark.session import build_session
from clickspark.sources.captures import load_catalog
from clickspark.sources.inputs import read_event_files, read_requests
from clickspark.sources.lake import RECORDS_PER_FILE, Lake
from clickspark.sources.tables import AppendTable
from clickspark.sources.topics import Topic, open_topic
from clickspark.streaming import (
    archive,
    collector,
    enrichment,
    monitors,
    unique_users,
    visits,
)
from clickspark.streaming.flow import Lakes, Topics, start_flow
from clickspark.streaming.runtime import StreamingJob, StreamOptions

COMMANDS: dict[str, Callable[..., Any]] = {}


def command(function: Callable[..., Any]) -> Callable[..., Any]:
    """Register a function as a subcommand, using its hyphenated name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def flow(
    spark: SparkSession,
    catalog: SchemaCatalog,
    options: StreamOptions,
    requests: str,
    topics: str,
    lakes: str,
    request_format: str = "parquet",
    raw_subject: str = "",
    enriched_subject: str = "",
    records_per_file: int = RECORDS_PER_FILE,
    folder_hours: int = 1,
) -> StreamingJob:
    """Run the full pipeline from requests to the three lakes, using the latest raw and enriched schemas."""
    requests_df = read_requests(spark, requests, request_format, streaming=True)
    targets = Topics.under(spark, topics), Lakes.under(
        spark, lakes, records_per_file, folder_hours * HOUR
    )
    subjects = (
        raw_subject or catalog[RAW_SCHEMA_ID].subject,
        enriched_subject or catalog[ENRICHED_SCHEMA_ID].subject,
    )
    return start_flow(requests_df, *targets, catalog, options, *subjects)


@command
def collect(
    spark: SparkSession,
    catalog: SchemaCatalog,
    options: StreamOptions,
    requests: str,
    raw: Topic,
    invalid: Topic,
    answers: str,
    request_format: str = "parquet",
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
) -> StreamingJob:
    """Validate a stream of requests, route their events and write a response for each request."""
    requests_df = read_requests(spark, requests, request_format, streaming=True)
    response_table = ingest_jobs.response_table(spark, answers)
    return collector.start_collector(
        requests_df,
        raw,
        invalid,
        catalog[subject or schema_id],
        options,
        response_table,
    )


@command
def collect_files(
    spark: SparkSession,
    catalog: SchemaCatalog,
    options: StreamOptions,
    files: str,
    raw: Topic,
    invalid: Topic,
    skipped: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
) -> StreamingJob:
    """Watch a directory for new JSON Lines event files and route their events."""
    lines_df = read_event_files(spark, files, streaming=True)
    skipped_table = ingest_jobs.skipped_line_table(spark, skipped)
    return collector.start_file_collector(
        lines_df, raw, invalid, catalog[subject or schema_id], options, skipped_table
    )


@command
def enrich(
    catalog: SchemaCatalog,
    options: StreamOptions,
    source: Topic,
    target: Topic,
    failed: Topic,
    source_schema_id: int = RAW_SCHEMA_ID,
    source_subject: str = "",
    target_schema_id: int = ENRICHED_SCHEMA_ID,
    target_subject: str = "",
) -> StreamingJob:
    """Add lineage metadata to the raw stream."""
    schemas = (
        catalog.versions(source_subject or source_schema_id),
        catalog[target_subject or target_schema_id],
    )
    return enrichment.start_enrichment(source, target, failed, *schemas, options)


@command
def count_users(
    catalog: SchemaCatalog,
    options: StreamOptions,
    source: Topic,
    target: Topic,
    approximate: bool = False,
    schema_id: int = ENRICHED_SCHEMA_ID,
    subject: str = "",
) -> StreamingJob:
    """Publish the running count of distinct customers per day."""
    versions = catalog.versions(subject or schema_id)
    return unique_users.start_daily_counts(
        source, target, versions, options, approximate
    )


@command
def archive_events(
    spark: SparkSession,
    catalog: SchemaCatalog,
    options: StreamOptions,
    source: Topic,
    lake: str,
    unreadable: Topic,
    time_field: str = "event.timestamp",
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
    file_format: str = "avro",
    records_per_file: int = RECORDS_PER_FILE,
    folder_hours: int = 1,
) -> StreamingJob:
    """Archive a raw or enriched topic, partitioned by the hour of a timestamp field."""
    target = Lake(spark, lake, file_format, records_per_file, folder_hours * HOUR)
    versions = catalog.versions(subject or schema_id)
    return archive.start_event_archive(
        source, target, versions, options, unreadable, time_field
    )


@command
def archive_dead_letters(
    spark: SparkSession,
    options: StreamOptions,
    source: Topic,
    lake: str,
    records_per_file: int = RECORDS_PER_FILE,
    folder_hours: int = 1,
) -> StreamingJob:
    """Archive dead letters, partitioned by arrival hour."""
    target = Lake(spark, lake, "json", records_per_file, folder_hours * HOUR)
    return archive.start_dead_letter_archive(source, target, options)


@command
def archive_counts(
    spark: SparkSession,
    options: StreamOptions,
    source: Topic,
    lake: str,
    unusable: Topic,
    records_per_file: int = RECORDS_PER_FILE,
    folder_hours: int = 1,
) -> StreamingJob:
    """Archive the daily count changelog, partitioned by the day each update applies to."""
    target = Lake(spark, lake, "json", records_per_file, folder_hours * HOUR)
    return archive.start_changelog_archive(source, target, options, unusable)


@command
def dedupe(
    catalog: SchemaCatalog,
    options: StreamOptions,
    source: Topic,
    target: Topic,
    schema_id: int = ENRICHED_SCHEMA_ID,
    subject: str = "",
) -> StreamingJob:
    """Deduplicate a topic's events and publish them to the target topic."""
    return enrichment.start_deduplication(
        source, target, catalog.versions(subject or schema_id), options
    )


@command
def mirror(options: StreamOptions, source: Topic, target: Topic) -> StreamingJob:
    """Copy one topic to another, for example from Kafka to a directory."""
    return enrichment.start_mirror(source, target, options)


@command
def current_counts(
    spark: SparkSession, options: StreamOptions, source: Topic, table: str
) -> StreamingJob:
    """Maintain a table of the latest count per day from the changelog."""
    return unique_users.CurrentDailyCounts(spark, table).follow(source, options)


@command
def hourly_users(
    spark: SparkSession,
    options: StreamOptions,
    events: str,
    table: str,
    late: str,
    grace_hours: int = 24,
) -> StreamingJob:
    """Maintain a table of hourly distinct customer counts, and write late events to a separate table."""
    outputs = unique_users.get_hourly_count_table(spark, table), _event_table(
        spark, late
    )
    events_df = _event_table(spark, events).stream()
    return unique_users.start_hourly_counts(
        events_df, *outputs, options, timedelta(hours=grace_hours)
    )


@command
def sessions(
    spark: SparkSession, options: StreamOptions, events: str, table: str
) -> StreamingJob:
    """Maintain a table of customer sessions."""
    return visits.LiveSessions(spark, table).follow(
        _event_table(spark, events).stream(), options
    )


@command
def abandoned_carts(
    spark: SparkSession, options: StreamOptions, events: str, table: str
) -> StreamingJob:
    """Maintain a table of cart additions not followed by an order within an hour."""
    return visits.AbandonedCarts(spark, table).follow(
        _event_table(spark, events).stream(), options
    )


@command
def trending(
    spark: SparkSession,
    catalog: SchemaCatalog,
    options: StreamOptions,
    source: Topic,
    table: str,
    schema_id: int = ENRICHED_SCHEMA_ID,
    subject: str = "",
) -> StreamingJob:
    """Maintain a table of the most active products per one-hour sliding window."""
    trending_table = monitors.get_trending_table(spark, table)
    return monitors.start_trending_products(
        source, trending_table, catalog.versions(subject or schema_id), options
    )


@command
def reject_rate(
    spark: SparkSession,
    options: StreamOptions,
    raw: Topic,
    invalid: Topic,
    table: str,
    alert_above: float = 0.25,
) -> StreamingJob:
    """Maintain a table of hourly dead-letter rates, with alerts."""
    return monitors.start_reject_rate(
        raw, invalid, monitors.reject_rate_table(spark, table), options, alert_above
    )


@command
def ingest(
    spark: SparkSession,
    catalog: SchemaCatalog,
    requests: str,
    raw: Topic,
    invalid: Topic,
    load: str,
    request_format: str = "parquet",
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
) -> None:
    """Validate a directory of requests and route their events."""
    schema = catalog[subject or schema_id]
    ingest_jobs.ingest_requests(
        read_requests(spark, requests, request_format), raw, invalid, schema, load
    )


@command
def ingest_files(
    spark: SparkSession,
    catalog: SchemaCatalog,
    files: str,
    raw: Topic,
    invalid: Topic,
    load: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
) -> None:
    """Load a directory of JSON Lines event files and print an ingestion summary."""
    print(
        ingest_jobs.ingest_event_files(
            spark, files, raw, invalid, catalog[subject or schema_id], load
        )
    )


@command
def backfill(
    spark: SparkSession,
    catalog: SchemaCatalog,
    source: Topic,
    table: str,
    failures: str,
) -> None:
    """Backfill a typed table by enriching the stored raw messages missing from it."""
    target_schema = catalog[ENRICHED_SCHEMA_ID]
    outputs = message_jobs.enriched_table(
        spark, table, target_schema
    ), message_jobs.failure_table(spark, failures)
    message_jobs.backfill_enriched(
        source.read(), catalog.versions(RAW_SCHEMA_ID), target_schema, *outputs
    )


@command
def republish(
    spark: SparkSession, catalog: SchemaCatalog, events: str, target: Topic, load: str
) -> None:
    """Republish stored events to the enriched topic."""
    message_jobs.republish_events(
        _event_table(spark, events).read(), target, catalog[ENRICHED_SCHEMA_ID], load
    )


@command
def quarantine(catalog: SchemaCatalog, source: Topic, target: Topic, load: str) -> None:
    """Copy the raw messages that cannot be enriched to a quarantine topic."""
    message_jobs.quarantine_messages(
        source.read(), catalog.versions(RAW_SCHEMA_ID), target, load
    )


@command
def upgrade(
    catalog: SchemaCatalog,
    source: Topic,
    target: Topic,
    unreadable: Topic,
    load: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
) -> None:
    """Re-encode a topic's messages with the latest version of their schema."""
    message_jobs.upgrade_messages(
        source.read(), catalog.versions(subject or schema_id), target, unreadable, load
    )


@command
def replay(
    spark: SparkSession,
    catalog: SchemaCatalog,
    source: Topic,
    raw: Topic,
    still_invalid: Topic,
    ledger: str,
) -> None:
    """Repair dead letters and republish those that then pass validation."""
    outputs = raw, still_invalid, message_jobs.replay_ledger(spark, ledger)
    message_jobs.replay_dead_letters(source.read(), catalog[RAW_SCHEMA_ID], *outputs)


@command
def merge(spark: SparkSession, events: str, table: str) -> None:
    """Insert missing events into a date-partitioned table."""
    lake_jobs.merge_events(_event_table(spark, events).read(), table).orderBy(
        "event_date"
    ).show()


@command
def compact(
    spark: SparkSession,
    catalog: SchemaCatalog,
    lake: str,
    target: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
    records_per_file: int = lake_jobs.COMPACT_RECORDS_PER_FILE,
    days: str = "",
) -> None:
    """Compact an event archive into a few large files per day, optionally only for the given comma-separated days."""
    columns = archive.event_archive_columns(catalog.versions(subject or schema_id)[-1])
    dates = [date.fromisoformat(day) for day in days.split(",")] if days else None
    lake_jobs.compact_lake(
        Lake(spark, lake), columns, target, records_per_file, dates
    ).orderBy("event_date").show()


@command
def fold_late(
    spark: SparkSession,
    catalog: SchemaCatalog,
    lake: str,
    target: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
    records_per_file: int = lake_jobs.COMPACT_RECORDS_PER_FILE,
) -> None:
    """Merge archived events missing from a compacted lake into its daily partitions."""
    columns = archive.event_archive_columns(catalog.versions(subject or schema_id)[-1])
    lake_jobs.merge_late_records(
        Lake(spark, lake), columns, target, records_per_file
    ).orderBy("event_date").show()


@command
def expiry_report(
    spark: SparkSession,
    catalog: SchemaCatalog,
    lake: str,
    compacted: str,
    limit: datetime,
    output: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
    folder_hours: int = 1,
) -> None:
    """Report which archive partitions up to a cutoff are fully covered by the compacted lake. Nothing is deleted."""
    columns = archive.event_archive_columns(catalog.versions(subject or schema_id)[-1])
    source = Lake(spark, lake, folder_width=folder_hours * HOUR)
    lake_jobs.expiry_report(source, columns, compacted, limit).write.parquet(output)


@command
def extract(
    spark: SparkSession,
    catalog: SchemaCatalog,
    lake: str,
    start: datetime,
    end: datetime,
    output: str,
    schema_id: int = RAW_SCHEMA_ID,
    subject: str = "",
    folder_hours: int = 1,
) -> None:
    """Export the archived events in a time range as Parquet."""
    columns = archive.event_archive_columns(catalog.versions(subject or schema_id)[-1])
    source = Lake(spark, lake, folder_width=folder_hours * HOUR)
    source.read_range(columns, event_time(), start, end).write.parquet(output)


@command
def update_daily_users(spark: SparkSession, events: str, table: str, load: str) -> None:
    """Update the daily counts and their history from a batch of events."""
    incremental.DailyUserCounts(spark, table).apply(
        _event_table(spark, events).read(), load
    )


@command
def update_customers(spark: SparkSession, events: str, table: str, load: str) -> None:
    """Update the customer activity table from a batch of events."""
    incremental.CustomerActivity(spark, table).apply(
        _event_table(spark, events).read(), load
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a named query on a captured dataset, and write the result as Parquet or show its first rows."""
    queries_by_name = named_queries()
    if name not in queries_by_name:
        sys.exit(f"no query is named {name!r}; the command 'queries' lists them")
    result_df = queries_by_name[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


@command
def queries() -> None:
    """List the named queries."""
    for name, function in sorted(named_queries().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job runs until it is drained, interrupted or terminated."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    function = COMMANDS[args.command]
    arg_types = _get_parameter_types(function)
    spark = (
        build_session(f"clickspark {args.command}", args.master) if arg_types else None
    )
    job = function(
        **{
            name: _resolve_argument(spark, args, name, arg_type)
            for name, arg_type in arg_types.items()
        }
    )
    if job:
        previous_handler = signal.signal(signal.SIGTERM, lambda *_: job.request_stop())
        try:
            job.wait()
        finally:
            signal.signal(signal.SIGTERM, previous_handler)


def _event_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, ENRICHED_EVENT.spark_type)


def _get_parameter_types(function: Callable[..., Any]) -> dict[str, type]:
    return {
        name: arg_type
        for name, arg_type in get_type_hints(function).items()
        if name != "return"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickspark", description="Clickstream jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one from spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for arg_name, arg_type in _get_parameter_types(function).items():
            _add_flags(subparser, signature.parameters[arg_name], arg_type)
    return parser


def _add_flags(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, arg_type: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if arg_type is SchemaCatalog:
        parser.add_argument(
            "--schemas",
            help="Parquet table of schema versions; by default the standard ones",
        )
    elif arg_type is StreamOptions:
        parser.add_argument(
            "--checkpoint", required=True, help="folder from which the job resumes"
        )
        parser.add_argument(
            "--drain", action="store_true", help="handle what is there, then end"
        )
        parser.add_argument(
            "--interval", type=float, metavar="SECONDS", help="time between batches"
        )
        parser.add_argument(
            "--from-latest",
            action="store_true",
            help="skip a topic's backlog on the first run",
        )
        parser.add_argument(
            "--retention",
            type=float,
            metavar="HOURS",
            help="forget older state; by default never",
        )
    elif arg_type is Topic:
        parser.add_argument(
            flag,
            required=True,
            metavar="TOPIC",
            help="a folder or kafka://host:port/name",
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type is datetime:
        parser.add_argument(
            flag,
            required=True,
            type=datetime.fromisoformat,
            help="ISO time; UTC without a zone",
        )
    elif parameter.default is not parameter.empty:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)r"
        )
    elif arg_type is not SparkSession:
        parser.add_argument(flag, type=arg_type, required=True)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str, arg_type: type
) -> Any:
    if arg_type is SparkSession:
        return spark
    if arg_type is SchemaCatalog:
        return (
            load_catalog(spark.read.parquet(args.schemas))
            if args.schemas
            else STANDARD_CATALOG
        )
    if arg_type is StreamOptions:
        interval = timedelta(seconds=args.interval) if args.interval else None
        retention = timedelta(hours=args.retention) if args.retention else None
        return StreamOptions(
            args.checkpoint, args.drain, interval, args.from_latest, retention
        )
    value = getattr(args, name)
    return open_topic(spark, value) if arg_type is Topic else value
