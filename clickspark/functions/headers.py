"""Column functions for message headers: ordered (key, bytes) entries that may have duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names shared by topic producers and consumers.
CORRELATION_ID = "X-Correlation-ID"
ERROR_MESSAGE = "X-Error-Message"

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
TEXT_HEADERS_TYPE = "array<struct<key: string, value: string>>"


def empty_headers() -> Column:
    """Return an empty header array."""
    return F.array().cast(HEADERS_TYPE)


def append_header(headers: Column, key: str, value: Column) -> Column:
    """Append a header unless its value is null or empty."""
    entry = F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))
    new_entries = F.when(F.octet_length(value) > 0, F.array(entry)).otherwise(
        empty_headers()
    )
    return F.concat(F.coalesce(headers, empty_headers()), new_entries)


def get_header_text(headers: Column, key: str | Column) -> Column:
    """Return the last value for an exact key match as a string; null if the key is missing or that value is null."""
    # A lambda over the entries would disable code generation for the whole projection.
    position_from_end = F.array_position(F.reverse(headers["key"]), F.lit(key))
    return F.get(F.reverse(headers["value"]), position_from_end.cast("int") - 1).cast(
        "string"
    )


def header_count(headers: Column) -> Column:
    """Return the number of headers, including duplicates, or 0 if the array is null."""
    return F.coalesce(F.array_size(headers), F.lit(0))


def decode_headers(headers: Column) -> Column:
    """Decode header values as UTF-8, preserving entry order."""
    return headers.cast(TEXT_HEADERS_TYPE)


def headers_to_map(headers: Column) -> Column:
    """Convert headers to a string map with the last value per key. `map_from_entries` would fail on duplicate keys."""
    keys = F.array_distinct(headers["key"])
    return F.map_from_arrays(
        keys, F.transform(keys, lambda key: get_header_text(headers, key))
    )
