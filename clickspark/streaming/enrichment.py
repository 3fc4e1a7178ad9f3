"""Topic-to-topic streaming jobs: enrichment, deduplication and mirroring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.operators.enrich import enrich
from clickspark.operators.messages import (
    POSITION_COLUMNS,
    decode_messages,
    message_columns,
    rewrite_values,
    set_aside,
)
from clickspark.operators.rows import deduplicate_stream
from clickspark.schemas import METADATA, RecordSchema
from clickspark.sources.topics import Topic
from clickspark.streaming.runtime import StreamingJob, StreamOptions, start_batches
from clickspark.workspace import cached


def start_enrichment(
    source: Topic,
    target: Topic,
    quarantine: Topic,
    schema_versions: Sequence[RecordSchema],
    target_schema: RecordSchema,
    options: StreamOptions,
) -> StreamingJob:
    """Add lineage metadata to each raw message and publish it without a key or headers.

    Messages that cannot be enriched are sent to `quarantine` with their error and do not fail the stream.
    """

    def publish_batch(batch: DataFrame, load: str) -> None:
        with cached(batch):
            enriched = batch.filter(F.isnull("error"))
            target.publish(
                enriched.select(
                    *message_columns(F.col("msg_value")), *POSITION_COLUMNS
                ),
                load,
            )
            quarantine.publish(set_aside(batch), load)

    messages = enrich(options.subscribe(source), schema_versions, target_schema)
    return start_batches(
        rewrite_values(messages, target_schema), publish_batch, options
    )


def start_deduplication(
    source: Topic,
    target: Topic,
    schema_versions: Sequence[RecordSchema],
    options: StreamOptions,
) -> StreamingJob:
    """Deduplicate events by content, publishing the first decodable message for each.

    Duplicates are dropped however late they arrive, unless `options.retention` is set.
    The state store holds a 32-byte digest per event instead of the full payload.
    """
    latest_schema = schema_versions[-1]
    content_schema = latest_schema.only(
        *(name for name in latest_schema.names if name != METADATA.name)
    )
    messages = options.subscribe(source)
    decoded = decode_messages(messages, schema_versions, content_schema).filter(
        F.isnull("error")
    )
    hashed = decoded.select(
        *messages.columns, F.unhex(F.sha2(F.to_json("record"), 256)).alias("digest")
    )
    deduplicated = deduplicate_stream(hashed, ["digest"], options.retention).drop(
        "digest"
    )
    return start_batches(deduplicated, target.publish, options)


def start_mirror(source: Topic, target: Topic, options: StreamOptions) -> StreamingJob:
    """Copy every message to another topic, including those that cannot be decoded."""
    return start_batches(options.subscribe(source), target.publish, options)
