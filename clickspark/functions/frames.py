"""Avro message framing (Confluent wire format): a zero magic byte, a four-byte schema ID, then the record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
ID_BYTES = 4
FRAME_BYTES = len(MAGIC) + ID_BYTES


def bytes_to_unsigned(value: Column) -> Column:
    """Decode big-endian bytes as a non-negative long."""
    return F.conv(F.hex(value), 16, 10).cast("long")


def unsigned_to_bytes(number: Column, num_bytes: int) -> Column:
    """Encode an unsigned integer as `num_bytes` big-endian bytes. An out-of-range value fails the job."""
    hex_digits = F.hex(number)
    overflow_error = F.raise_error(
        F.concat(
            number.cast("string"), F.lit(f" does not fit {num_bytes} unsigned bytes")
        )
    )
    is_out_of_range = (number < 0) | (F.length(hex_digits) > 2 * num_bytes)
    return F.when(is_out_of_range, overflow_error).otherwise(
        F.unhex(F.lpad(hex_digits, 2 * num_bytes, "0"))
    )


def add_frame(payload: Column, schema_id: int) -> Column:
    """Prepend the frame header to an encoded record. The header is constant-folded into one literal."""
    return F.concat(
        F.lit(MAGIC), unsigned_to_bytes(F.lit(schema_id), ID_BYTES), payload
    )


def frame_body(value: Column) -> Column:
    """Return the payload after the frame header."""
    return F.substr(value, F.lit(FRAME_BYTES + 1))


def frame_schema_id(value: Column) -> Column:
    """Return the schema ID from the frame header, or null if the value has no valid header."""
    is_framed = (F.octet_length(value) >= FRAME_BYTES) & F.startswith(
        value, F.lit(MAGIC)
    )
    return F.when(
        is_framed, bytes_to_unsigned(F.substring(value, len(MAGIC) + 1, ID_BYTES))
    )


def is_framed_with(value: Column, schema_id: int) -> Column:
    """Check whether the value starts with the frame header for `schema_id`."""
    return F.startswith(value, F.lit(MAGIC + schema_id.to_bytes(ID_BYTES, "big")))


def frame_error(value: Column, known_ids: Iterable[int]) -> Column:
    """Return a framing error code, or null if the header is valid and has a known schema ID."""
    return (
        F.when(value.isNull(), "null_value")
        .when(F.octet_length(value) < FRAME_BYTES, "short_frame")
        .when(~F.startswith(value, F.lit(MAGIC)), "bad_magic")
        .when(~frame_schema_id(value).isin(*known_ids), "unknown_schema")
    )
