"""Encode and decode framed Avro messages. All steps are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.avro import decode_record, encode_record, evolve_record
from clickspark.functions.frames import (
    add_frame,
    frame_body,
    frame_error,
    frame_schema_id,
    is_framed_with,
)
from clickspark.functions.headers import (
    ERROR_MESSAGE,
    HEADERS_TYPE,
    append_header,
    headers_to_map,
)
from clickspark.schemas import RecordSchema

POSITION_COLUMNS = ("msg_partition", "msg_offset")


def message_columns(
    value: Column, key: Column | None = None, headers: Column | None = None
) -> list[Column]:
    """Return the message columns to publish to a topic. The key and headers default to null."""
    return [
        F.lit(key).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        F.lit(headers).cast(HEADERS_TYPE).alias("headers"),
    ]


def framed_record(schema: RecordSchema) -> Column:
    """Encode the `record` column as framed Avro. Returns null if the record or any required field is null."""
    return add_frame(encode_record("record", schema), schema.schema_id)


def decode_messages(
    messages: DataFrame,
    schemas: Sequence[RecordSchema],
    reader: RecordSchema | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Decode each message, adding `schema_id`, `record` and `error`.

    Each message is decoded with the writer schema named in its frame, then projected onto the `reader` schema,
    which defaults to the last of `schemas`. Undecodable messages get a null record and one of the errors
    null_value, short_frame, bad_magic, unknown_schema or bad_body. With `fail_fast`, they fail the job instead.
    """
    reader = reader or schemas[-1]
    value = F.col("msg_value")
    writers = {f"written_{writer.schema_id}": writer for writer in schemas}
    decoded_cols = {
        name: decode_record(
            F.when(is_framed_with(value, writer.schema_id), frame_body(value)),
            writer,
            reader,
        )
        for name, writer in writers.items()
    }
    projected = (
        evolve_record(F.col(name), writer.fields, reader.fields)
        for name, writer in writers.items()
    )
    is_decoded = F.greatest(
        F.lit(False), *(F.col(name).isNotNull() for name in writers)
    )
    error = F.coalesce(
        frame_error(value, [writer.schema_id for writer in schemas]), F.lit("bad_body")
    )
    decoded = messages.withColumns(decoded_cols).select(
        *messages.columns,
        frame_schema_id(value).alias("schema_id"),
        F.coalesce(*projected).alias("record"),
        F.when(~is_decoded, error).alias("error"),
    )
    if fail_fast:
        error_msg = F.format_string(
            "unreadable message at partition %d, offset %d: %s",
            *POSITION_COLUMNS,
            "error",
        )
        return decoded.filter(
            F.assert_true(F.col("error").isNull(), error_msg).isNull()
        )
    return decoded


def decode_valid_records(
    messages: DataFrame,
    schemas: Sequence[RecordSchema],
    reader: RecordSchema | None = None,
) -> DataFrame:
    """Return successfully decoded messages as typed columns, with their partition, offset, timestamp and headers."""
    decoded = decode_messages(messages, schemas, reader)
    return decoded.filter(F.col("error").isNull()).select(
        *POSITION_COLUMNS, "record_ts", "headers", "record.*"
    )


def check_messages(messages: DataFrame, schemas: Sequence[RecordSchema]) -> DataFrame:
    """Add only the `error` column of `decode_messages`. Validates entire records but builds just one field."""
    latest = schemas[-1]
    return decode_messages(messages, schemas, latest.only(latest.names[0])).drop(
        "schema_id", "record"
    )


def set_aside(messages: DataFrame) -> DataFrame:
    """Return messages that have an `error`, unchanged except for an appended error header."""
    headers = append_header(F.col("headers"), ERROR_MESSAGE, F.col("error"))
    return messages.filter(F.col("error").isNotNull()).select(
        *message_columns(F.col("msg_value"), F.col("msg_key"), headers),
        "record_ts",
        *POSITION_COLUMNS,
    )


def encode_events(
    events: DataFrame, schema: RecordSchema, *lineage_cols: str | Column
) -> DataFrame:
    """Encode each typed event as a message with no key or headers. `lineage_cols` identify the source event."""
    records = events.withColumn("record", F.struct(*schema.names))
    return records.select(*message_columns(framed_record(schema)), *lineage_cols)


def rewrite_values(decoded: DataFrame, schema: RecordSchema) -> DataFrame:
    """Re-encode each message's value from its `record` using `schema`. Keeps the original bytes if that fails."""
    encoded = decoded.withColumn("rewritten", framed_record(schema))
    return encoded.withColumns(
        {
            "msg_value": F.coalesce("rewritten", "msg_value"),
            "error": F.coalesce(
                "error", F.when(F.col("rewritten").isNull(), "missing_required_field")
            ),
        }
    ).drop("record", "rewritten")


def headers_by_name(messages: DataFrame) -> DataFrame:
    """Return one row per message and distinct header key, with the key's last text value and occurrence count."""
    header_keys = F.col("headers.key")
    exploded = messages.select(
        "*",
        F.explode(headers_to_map(F.col("headers"))).alias(
            "header_name", "header_value"
        ),
    )
    other_keys = F.array_remove(header_keys, F.col("header_name"))
    return exploded.withColumn(
        "entries", F.array_size(header_keys) - F.array_size(other_keys)
    )
