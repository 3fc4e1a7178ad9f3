"""Synthetic test data builders, pure-Python wire format encoders, and assertion helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickspark.schemas import ENRICHED_EVENT, RecordSchema, SchemaCatalog
from clickspark.sources.captures import MESSAGE_COLUMNS, REQUEST_COLUMNS, TABLES
from clickspark.sources.tables import to_struct_type
from clickspark.sources.topics import FolderTopic

START_TIME = datetime(2024, 12, 30, 12)


def _record_schema(name: str, *fields: dict) -> dict:
    return {"type": "record", "name": name, "fields": list(fields)}


def _required_field(name: str, avro_type: str | dict = "string") -> dict:
    return {"name": name, "type": avro_type}


def _optional_field(name: str, avro_type: str = "string") -> dict:
    return {"name": name, "type": ["null", avro_type], "default": None}


_DETAIL_FIELDS = (
    _required_field("user_agent"),
    _required_field("ip"),
    _optional_field("customer_id", "long"),
    _required_field("timestamp"),
    _optional_field("page"),
    _optional_field("query"),
    _optional_field("product", "long"),
    _optional_field("referrer"),
    _optional_field("position", "long"),
)
_BASE_FIELDS = (_required_field("id", "long"), _required_field("type"))
_LINEAGE_SCHEMA = _record_schema(
    "Lineage",
    _required_field("correlation_id"),
    _required_field("timestamp"),
    _required_field("schema_id", "long"),
)
_ADDED_FIELDS = (
    _required_field("channel") | {"default": "web"},
    _optional_field("quantity", "long"),
)

AVRO_SCHEMAS = {
    1: _record_schema(
        "Event",
        *_BASE_FIELDS,
        _required_field("event", _record_schema("Details", *_DETAIL_FIELDS)),
    ),
    2: _record_schema(
        "Event",
        *_BASE_FIELDS,
        _required_field("event", _record_schema("Details", *_DETAIL_FIELDS)),
        _required_field("metadata", _LINEAGE_SCHEMA),
    ),
    3: _record_schema(
        "Event",
        *_BASE_FIELDS,
        _required_field(
            "event", _record_schema("Details", *_DETAIL_FIELDS, *_ADDED_FIELDS)
        ),
    ),
}
SCHEMA_ROWS = [
    {
        "schema_id": schema_id,
        "subject": subject,
        "version_no": version,
        "schema_text": json.dumps(AVRO_SCHEMAS[schema_id]),
    }
    for schema_id, subject, version in [
        (1, "raw", 1),
        (2, "enriched", 1),
        (3, "raw", 2),
    ]
]
CATALOG = SchemaCatalog(RecordSchema.parse(*row.values()) for row in SCHEMA_ROWS)


class UnavailableTopic(FolderTopic):
    """A topic on which every write fails."""

    def publish(self, messages: DataFrame, load_id: str) -> bool:
        raise ConnectionError("the topic is down")


def at(**offset: float) -> datetime:
    """Return START_TIME shifted by the given offset."""
    return START_TIME + timedelta(**offset)


def raw_event(
    id: int = 1, type: str = "page_view", time: datetime | str = START_TIME, **details
) -> dict:
    """Build a valid raw event with all nine detail fields, applying any overrides in `details`."""
    timestamp = time if isinstance(time, str) else time.isoformat()
    null_fields = dict.fromkeys(field["name"] for field in _DETAIL_FIELDS)
    required_fields = {"user_agent": "A/1", "ip": "10.0.0.1", "timestamp": timestamp}
    return {"id": id, "type": type, "event": null_fields | required_fields | details}


def event(
    *args, arrived: datetime | str = START_TIME, request: str = "request", **details
) -> dict:
    """Build an event enriched with lineage metadata."""
    metadata = {"correlation_id": request, "timestamp": str(arrived), "schema_id": 1}
    return raw_event(*args, **details) | {"metadata": metadata}


def encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    buffer = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        buffer.append(low_bits + 128)
    return bytes([*buffer, zigzag])


def encode_avro(value, schema: str | list | dict) -> bytes:
    if isinstance(schema, list):
        branch = schema.index("null") if value is None else 1 - schema.index("null")
        return encode_varint(branch) + (
            b"" if value is None else encode_avro(value, schema[branch])
        )
    if isinstance(schema, dict):
        return b"".join(
            encode_avro(value.get(f["name"], f.get("default")), f["type"])
            for f in schema["fields"]
        )
    return (
        encode_varint(value)
        if schema == "long"
        else encode_varint(len(value.encode())) + value.encode()
    )


def encode_confluent_avro(record: dict, schema_id: int) -> bytes:
    return (
        b"\0"
        + schema_id.to_bytes(4, "big")
        + encode_avro(record, AVRO_SCHEMAS[schema_id])
    )


def message(
    offset: int,
    value: bytes | None,
    headers: Iterable[tuple[str, str | None]] | None = None,
    partition: int = 0,
    time: datetime = START_TIME,
    key: str | None = None,
) -> dict:
    encoded_headers = headers and [
        {"key": name, "value": None if text is None else text.encode()}
        for name, text in headers
    ]
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "topic",
        "record_ts": time,
        "msg_key": None if key is None else key.encode(),
        "msg_value": value,
        "headers": encoded_headers,
    }


def create_arrow_table(records: Iterable[dict], schema: str | StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(to_struct_type(schema)))


def create_df(
    spark: SparkSession, schema: str | StructType, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    struct_type = to_struct_type(schema)
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in records
    )
    return spark.createDataFrame(
        create_arrow_table(row_dicts, struct_type), struct_type
    )


def create_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return create_df(spark, ENRICHED_EVENT.spark_type, events)


def create_messages_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return create_df(spark, MESSAGE_COLUMNS, messages)


def create_requests_df(
    spark: SparkSession, bodies: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return create_df(
        spark,
        REQUEST_COLUMNS,
        (
            (request_id, START_TIME, body)
            for request_id, body in enumerate(bodies, first_id)
        ),
    )


def decode_headers(row) -> list[tuple[str, str | None]]:
    return [
        (header.key, None if header.value is None else bytes(header.value).decode())
        for header in row.headers
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the capture tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(0, 0) if value is None else (1, value) for value in rounded]
