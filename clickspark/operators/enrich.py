"""Enrichment of raw messages with lineage metadata, shared by the streaming job and the batch backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.headers import CORRELATION_ID, get_header_text
from clickspark.operators.messages import check_messages, decode_messages
from clickspark.schemas import METADATA, RecordSchema

MISSING_CORRELATION_ID = "missing_correlation_id"


def enrich(
    messages: DataFrame,
    schema_versions: Sequence[RecordSchema],
    target_schema: RecordSchema,
) -> DataFrame:
    """Add an enriched `record` conforming to `target_schema`, or an `error`, to each raw message.

    The metadata describes the raw message: its request's correlation id, its record timestamp as a string,
    and its writer schema id.
    """
    event_schema = target_schema.only(
        *(name for name in target_schema.names if name != METADATA.name)
    )
    decoded = _require_correlation_id(
        decode_messages(messages, schema_versions, event_schema)
    )
    metadata = F.struct(
        "correlation_id",
        F.col("record_ts").cast("string").alias("timestamp"),
        "schema_id",
    )
    record = F.when(
        F.col("error").isNull(), F.struct("record.*", metadata.alias(METADATA.name))
    )
    return decoded.withColumn("record", record).drop("correlation_id", "schema_id")


def check_enrichable(
    messages: DataFrame, schema_versions: Sequence[RecordSchema]
) -> DataFrame:
    """Add the `error` that `enrich` would report for each message, without building its record."""
    return _require_correlation_id(check_messages(messages, schema_versions)).drop(
        "correlation_id"
    )


def _require_correlation_id(decoded: DataFrame) -> DataFrame:
    missing_id_error = F.when(F.col("correlation_id").isNull(), MISSING_CORRELATION_ID)
    with_correlation_id = decoded.withColumn(
        "correlation_id", get_header_text(F.col("headers"), CORRELATION_ID)
    )
    return with_correlation_id.withColumn(
        "error", F.coalesce("error", missing_id_error)
    )
