"""Streaming monitors for the event reject rate and trending products, windowed by record timestamp.

Neither uses a watermark, so out-of-order messages are still counted. Their state holds only
aggregates, and rows are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.times import HOUR, hour_start, to_interval_string
from clickspark.operators.messages import decode_valid_records
from clickspark.operators.rows import top_per_group
from clickspark.schemas import RecordSchema
from clickspark.sources.tables import KeyedTable
from clickspark.sources.topics import Topic
from clickspark.streaming.runtime import StreamingJob, StreamOptions, start_batches
from clickspark.workspace import cached


def reject_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_reject_rate`."""
    schema = "hour_start timestamp, accepted bigint, rejected bigint, reject_rate double, alert boolean"
    return KeyedTable(spark, path, schema, ["hour_start"])


def start_reject_rate(
    raw_topic: Topic,
    invalid_topic: Topic,
    rates: KeyedTable,
    options: StreamOptions,
    alert_threshold: float = 0.25,
) -> StreamingJob:
    """Maintain the hourly dead-letter rate and flag hours in which it exceeds `alert_threshold`."""
    accepted = (
        options.child("raw")
        .subscribe(raw_topic)
        .select("record_ts", F.lit(False).alias("dead"))
    )
    rejected = (
        options.child("invalid")
        .subscribe(invalid_topic)
        .select("record_ts", F.lit(True).alias("dead"))
    )
    rate = F.col("rejected") / (F.col("accepted") + F.col("rejected"))
    hourly_rates = (
        accepted.union(rejected)
        .groupBy(hour_start(F.col("record_ts")).alias("hour_start"))
        .agg(
            F.count_if(~F.col("dead")).alias("accepted"),
            F.count_if("dead").alias("rejected"),
        )
        .withColumns({"reject_rate": rate, "alert": rate > alert_threshold})
    )
    return start_batches(hourly_rates, rates.apply, options, "update")


def get_trending_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_trending_products`."""
    schema = "period_start timestamp, place int, product bigint, events bigint"
    return KeyedTable(spark, path, schema, ["period_start", "place"])


def start_trending_products(
    source: Topic,
    rankings: KeyedTable,
    schema_versions: Sequence[RecordSchema],
    options: StreamOptions,
    places: int = 3,
    window_size: timedelta = HOUR,
    slide_interval: timedelta = HOUR / 4,
) -> StreamingJob:
    """Maintain the top `places` products by event count for each sliding window.

    Counts only increase, so a window's new top products must come from its previous top products or
    from those just updated. A micro-batch therefore never needs to scan the rest of the state.
    """

    def get_top_products(counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["period_start"], [F.desc("events"), F.asc("product")], places
        )

    def upsert_rankings(updated_counts: DataFrame, load: str) -> bool:
        with cached(get_top_products(updated_counts)) as top_updates:
            candidates = top_updates.unionByName(
                rankings.read(matching=top_updates.select("period_start"))
            )
            latest_counts = candidates.groupBy("period_start", "product").agg(
                F.max("events").alias("events")
            )
            return rankings.apply(get_top_products(latest_counts), load)

    events = decode_valid_records(
        options.subscribe(source),
        schema_versions,
        schema_versions[-1].only("event.product"),
    )
    counts = (
        events.select("record_ts", "event.product")
        .filter(F.isnotnull("product"))
        .groupBy(
            F.window(
                "record_ts",
                to_interval_string(window_size),
                to_interval_string(slide_interval),
            ),
            "product",
        )
        .agg(F.count("*").alias("events"))
        .select(F.col("window.start").alias("period_start"), "product", "events")
    )
    return start_batches(counts, upsert_rankings, options, "update")
