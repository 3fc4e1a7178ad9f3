"""Batch maintenance of the event topics: backfill, republishing, quarantine, migration and replay."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickspark.functions.headers import CORRELATION_ID
from clickspark.operators.enrich import check_enrichable, enrich
from clickspark.operators.messages import (
    POSITION_COLUMNS,
    decode_messages,
    encode_events,
    message_columns,
    rewrite_values,
    set_aside,
)
from clickspark.operators.repair import REPLAYED, repair_dead_letters
from clickspark.schemas import RecordSchema
from clickspark.sources.captures import MESSAGE_COLUMNS
from clickspark.sources.tables import AppendTable, to_struct_type
from clickspark.sources.topics import Topic
from clickspark.workspace import cached, materialize_with_metrics

_PUBLISHED = "_published"


def enriched_table(spark: SparkSession, path: str, schema: RecordSchema) -> AppendTable:
    """Return a typed table of enriched events, each with the partition and offset of its raw message."""
    position_schema = to_struct_type("msg_partition int, msg_offset bigint")
    return AppendTable(spark, path, StructType([*position_schema, *schema.spark_type]))


def failure_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table that stores each failed message in full, along with its error."""
    return AppendTable(spark, path, f"{MESSAGE_COLUMNS}, error string")


def replay_ledger(spark: SparkSession, path: str) -> AppendTable:
    """Return a table that records every dead letter processed by a replay, along with its outcome."""
    outcome_columns = (
        "correlation_id string, outcome string, error string, repaired_value binary"
    )
    return AppendTable(spark, path, f"{MESSAGE_COLUMNS}, {outcome_columns}")


def backfill_enriched(
    messages: DataFrame,
    schema_versions: Sequence[RecordSchema],
    target_schema: RecordSchema,
    events: AppendTable,
    failures: AppendTable,
) -> None:
    """Enrich stored raw messages into a typed table, and write those that fail to `failures`.

    Messages already in either table are skipped, so runs may be repeated, overlap or be interrupted.
    """
    pending = _filter_unprocessed(messages, events, failures)
    if pending is None:
        return
    # Null out the raw bytes of enriched messages: they are no longer needed and would double the cache size.
    outcomes = enrich(pending, schema_versions, target_schema).withColumns(
        {
            name: F.when(F.isnotnull("error"), F.col(name))
            for name in ("msg_value", "headers")
        }
    )
    with cached(outcomes):
        events.append(
            outcomes.filter(F.isnull("error")).select(*POSITION_COLUMNS, "record.*"),
            _new_load_id(),
        )
        failures.append(
            outcomes.filter(F.isnotnull("error")).drop("record"), _new_load_id()
        )


def republish_events(
    events: DataFrame, target_topic: Topic, schema: RecordSchema, load: str
) -> None:
    """Republish stored enriched events to a topic. A folder-backed topic also stores each event's ids unencoded."""
    target_topic.publish(
        encode_events(events, schema, "id", "metadata.correlation_id"), load
    )


def quarantine_messages(
    messages: DataFrame,
    schema_versions: Sequence[RecordSchema],
    quarantine_topic: Topic,
    load: str,
) -> None:
    """Copy the raw messages that cannot be enriched to a topic, intact and with an error header."""
    quarantine_topic.publish(
        set_aside(check_enrichable(messages, schema_versions)), load
    )


def upgrade_messages(
    messages: DataFrame,
    schema_versions: Sequence[RecordSchema],
    target_topic: Topic,
    dead_letter_topic: Topic,
    load: str,
) -> None:
    """Re-encode messages with the latest of `schema_versions`, preserving their keys, headers and timestamps."""
    with cached(
        rewrite_values(decode_messages(messages, schema_versions), schema_versions[-1])
    ) as upgraded:
        valid_messages = upgraded.filter(F.isnull("error")).drop("error")
        target_topic.publish(
            valid_messages.withColumnRenamed("schema_id", "from_schema_id"), load
        )
        dead_letter_topic.publish(set_aside(upgraded), load)


def replay_dead_letters(
    dead_letters: DataFrame,
    schema: RecordSchema,
    raw_topic: Topic,
    still_invalid_topic: Topic,
    ledger: AppendTable,
) -> None:
    """Republish the dead letters that are valid after repair, with their original correlation id.

    Outcomes are written to the ledger first and published from there. Messages already in the ledger are
    never reprocessed, and an interrupted run is completed by the next one.
    """
    pending = _filter_unprocessed(dead_letters, ledger)
    if pending is not None:
        ledger.append(repair_dead_letters(pending, schema), _new_load_id())
    marker_dir = ledger.folder / _PUBLISHED
    for load in reversed(
        list(
            takewhile(
                lambda load: not (marker_dir / load).exists(), ledger.recent_loads()
            )
        )
    ):
        _publish_outcomes(ledger.read(load), raw_topic, still_invalid_topic, load)
        (marker_dir / load).create_folder()


def _publish_outcomes(
    outcomes: DataFrame, raw_topic: Topic, still_invalid_topic: Topic, load: str
) -> None:
    is_replayed = F.col("outcome") == REPLAYED
    headers = F.slice(
        F.filter("headers", lambda header: header["key"] == CORRELATION_ID), -1, 1
    )
    events = outcomes.filter(is_replayed).select(
        *message_columns(F.col("repaired_value"), headers=headers), *POSITION_COLUMNS
    )
    raw_topic.publish(events, load)
    remaining = outcomes.filter(~is_replayed).withColumn(
        "error", F.coalesce("error", "outcome")
    )
    still_invalid_topic.publish(set_aside(remaining), load)


def _filter_unprocessed(messages: DataFrame, *tables: AppendTable) -> DataFrame | None:
    """Return the messages whose (partition, offset) is in none of the tables, or None if the result is known to be empty.

    The anti-joins use only the position columns. Few positions remain after a previous run, so the final
    semi-join avoids shuffling all payloads.
    """
    if not any(table.load_count() for table in tables):
        return messages
    positions = messages.select(*POSITION_COLUMNS)
    for table in tables:
        positions = positions.join(table.read(), list(POSITION_COLUMNS), "left_anti")
    positions, metrics = materialize_with_metrics(positions, messages=F.count("*"))
    return (
        messages.join(positions, list(POSITION_COLUMNS), "left_semi")
        if metrics["messages"]
        else None
    )


def _new_load_id() -> str:
    return uuid.uuid4().hex
