"""Streaming counts of distinct customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.times import DAY, HOUR, hour_start, add_interval
from clickspark.operators import unique_users
from clickspark.operators.events import arrival_time, event_time
from clickspark.operators.messages import decode_valid_records
from clickspark.operators.rows import deduplicate_stream, filter_not_null
from clickspark.schemas import RecordSchema
from clickspark.sources.tables import AppendTable, KeyedTable
from clickspark.sources.topics import Topic
from clickspark.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    start_batches,
    starting_job,
)


def start_daily_counts(
    source: Topic,
    changelog: Topic,
    schema_versions: Sequence[RecordSchema],
    options: StreamOptions,
    approximate: bool = False,
) -> StreamingJob:
    """Count distinct customers per day key and publish each update as a JSON message keyed by day.

    Late events can increase the count for any past day. The exact count keeps state for each customer
    and day, while the `approximate` one keeps a bounded sketch per day and also reports the event count.
    """
    reader_schema = schema_versions[-1].only(*unique_users.COUNTED_FIELDS)
    events = decode_valid_records(
        options.subscribe(source), schema_versions, reader_schema
    )
    if approximate:
        counts = unique_users.estimate_daily_users(events)
    else:
        counts = unique_users.count_daily_users(events, options.retention)
    return start_batches(
        unique_users.to_changelog(counts), changelog.publish, options, "update"
    )


class CurrentDailyCounts:
    """A materialized view of the daily count changelog.

    A deleted day is kept as a tombstone with a null count, so that a stale update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "day_key string, msg_offset bigint, msg_partition int, unique_users bigint, updated_at timestamp"
        self._table = KeyedTable(spark, path, schema, ["day_key"])

    def follow(self, changelog: Topic, options: StreamOptions) -> StreamingJob:
        """Stream changelog updates into the table. The highest offset wins, regardless of delivery order."""
        return start_batches(
            unique_users.changes_by_day(options.subscribe(changelog)),
            self._apply,
            options,
        )

    def read(self) -> DataFrame:
        """Read the non-null daily counts, each with the partition, offset and timestamp of its latest update."""
        return self._table.read().filter(F.isnotnull("unique_users"))

    def _apply(self, changes: DataFrame, load: str) -> bool:
        stored = self._table.read().withColumn("is_stored", F.lit(True))
        latest = unique_users.latest_per_day(
            changes.withColumn("is_stored", F.lit(False)).unionByName(stored)
        )
        return self._table.apply(latest.filter(~F.col("is_stored")), load)


def get_hourly_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_hourly_counts`."""
    return KeyedTable(
        spark,
        path,
        "hour_start timestamp, unique_users bigint, late_events bigint",
        ["hour_start"],
    )


def start_hourly_counts(
    events: DataFrame,
    counts: KeyedTable,
    late_events: AppendTable,
    options: StreamOptions,
    grace: timedelta = DAY,
) -> StreamingJob:
    """Count distinct customers per event-time hour, routing events that miss the grace period to `late_events`.

    Lateness is based on each event's own arrival time. A watermark would track the maximum event
    time seen, so one client clock set far in the future would mark all other events as late.
    """
    customer_events = events.filter(F.isnotnull("event.customer_id"))
    df = customer_events.withColumns(
        {"hour_start": hour_start(event_time()), "arrived": arrival_time()}
    )
    df = filter_not_null(df, "hour_start", "arrived")
    is_late = F.col("arrived") > add_interval(F.col("hour_start"), HOUR + grace)

    visits = df.filter(~is_late).select("hour_start", "event.customer_id")
    unique_visits = deduplicate_stream(
        visits, ["hour_start", "customer_id"], options.retention
    )
    hourly_counts = (
        unique_visits.unionByName(
            df.filter(is_late).select("hour_start"), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(
            F.count("customer_id").alias("unique_users"),
            F.count_if(F.isnull("customer_id")).alias("late_events"),
        )
    )
    with starting_job() as job:
        job.add(
            start_batches(
                hourly_counts, counts.apply, options.child("counts"), "update"
            )
        )
        job.add(
            start_batches(
                df.filter(is_late).select(events.columns),
                late_events.append,
                options.child("late"),
            )
        )
    return job
