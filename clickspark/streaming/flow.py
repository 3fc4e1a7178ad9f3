"""The end-to-end streaming pipeline from requests to the three lake datasets, run as one job."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickspark.functions.times import HOUR
from clickspark.schemas import ENRICHED_SCHEMA_ID, RAW_SCHEMA_ID, SchemaCatalog
from clickspark.sources.lake import RECORDS_PER_FILE, Lake
from clickspark.sources.topics import Topic, open_topic
from clickspark.streaming import archive
from clickspark.streaming.collector import start_collector
from clickspark.streaming.enrichment import start_enrichment
from clickspark.streaming.runtime import StreamingJob, StreamOptions, starting_job
from clickspark.streaming.unique_users import start_daily_counts


@dataclass(frozen=True)
class Topics:
    """The topics that connect the pipeline stages."""

    raw: Topic
    invalid: Topic
    enriched: Topic
    quarantine: Topic
    unique_users: Topic

    @classmethod
    def under(cls, spark: SparkSession, uri: str) -> Topics:
        """Open the topics by their standard names, in a directory or at `kafka://host:port[?option=value]`."""
        names = (
            "raw.events",
            "invalid.events",
            "latest.events",
            "quarantined.events",
            "unique.users",
        )
        base_uri, separator, query = uri.partition("?")
        return cls(
            *(
                open_topic(spark, f"{base_uri}/clickstream.{name}{separator}{query}")
                for name in names
            )
        )


@dataclass(frozen=True)
class Lakes:
    """The lake datasets that the pipeline writes to."""

    raw: Lake
    invalid: Lake
    unique_users: Lake

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        path: str,
        records_per_file: int = RECORDS_PER_FILE,
        folder_width: timedelta = HOUR,
    ) -> Lakes:
        """Return the datasets in their standard file formats, each in a subdirectory of `path`."""
        formats = {"raw": "avro", "invalid": "json", "unique_users": "json"}
        layout = (records_per_file, folder_width)
        return cls(
            **{
                name: Lake(spark, f"{path}/{name}", fmt, *layout)
                for name, fmt in formats.items()
            }
        )


def start_flow(
    requests: DataFrame,
    topics: Topics,
    lakes: Lakes,
    catalog: SchemaCatalog,
    options: StreamOptions,
    raw_schema: int | str = RAW_SCHEMA_ID,
    enriched_schema: int | str = ENRICHED_SCHEMA_ID,
) -> StreamingJob:
    """Start the collector, enrichment, daily count and three archive stages.

    Stages are coupled only through topics, and each resumes from its own checkpoint. In drain mode,
    a stage starts after its upstream stage has finished, so that it sees all of its input.
    Schemas are specified by ID or by subject; a subject resolves to its latest version at startup.
    """
    # Every stage must consume all upstream output, including messages written before it started.
    options_for = replace(options, from_latest=False).child
    raw_versions = catalog.versions(raw_schema)
    enriched_versions = catalog.versions(enriched_schema)

    with starting_job() as job:

        def add_producer(producer: StreamingJob) -> None:
            job.add(producer)
            if options.drain:
                producer.wait()

        add_producer(
            start_collector(
                requests,
                topics.raw,
                topics.invalid,
                catalog[raw_schema],
                options_for("collect"),
            )
        )
        job.add(
            archive.start_event_archive(
                topics.raw, lakes.raw, raw_versions, options_for("archive-raw")
            )
        )
        job.add(
            archive.start_dead_letter_archive(
                topics.invalid, lakes.invalid, options_for("archive-invalid")
            )
        )
        add_producer(
            start_enrichment(
                topics.raw,
                topics.enriched,
                topics.quarantine,
                raw_versions,
                catalog[enriched_schema],
                options_for("enrich"),
            )
        )
        add_producer(
            start_daily_counts(
                topics.enriched,
                topics.unique_users,
                enriched_versions,
                options_for("count"),
            )
        )
        job.add(
            archive.start_changelog_archive(
                topics.unique_users, lakes.unique_users, options_for("archive-counts")
            )
        )
    return job
