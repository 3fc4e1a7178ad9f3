"""Versioned Avro schemas, which drive validation, encoding, decoding and column types."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from typing import Any

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

LONG, STRING, RECORD = "long", "string", "record"

RAW_SCHEMA_ID = 1
ENRICHED_SCHEMA_ID = 2


class SchemaError(ValueError):
    """A schema uses an unsupported type, is not registered, or cannot read another one."""


@dataclass(frozen=True)
class Field:
    """An Avro record field. `null_branch` is the index of null in its union, if the field is nullable."""

    name: str
    kind: str
    null_branch: int | None = None
    default: int | str | None = None
    fields: tuple[Field, ...] = ()

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def may_be_absent(self) -> bool:
        return self.nullable or self.default is not None

    @property
    def spark_type(self) -> DataType:
        if self.kind == RECORD:
            return struct_type(self.fields)
        return LongType() if self.kind == LONG else StringType()


def struct_type(fields: Iterable[Field]) -> StructType:
    """Build a Spark `StructType` from the given record fields."""
    return StructType([StructField(field.name, field.spark_type) for field in fields])


@dataclass(frozen=True)
class RecordSchema:
    """A registered version of a subject's record schema."""

    schema_id: int
    subject: str
    version: int
    fields: tuple[Field, ...]

    @classmethod
    def parse(
        cls, schema_id: int, subject: str, version: int, schema_json: str
    ) -> RecordSchema:
        """Parse Avro schema JSON. Supports records, longs, strings and unions of one of those with null."""
        root = _parse_field({"name": subject, "type": json.loads(schema_json)})
        if root.kind != RECORD or root.nullable:
            raise SchemaError(f"schema {schema_id} is not a record")
        return cls(schema_id, subject, version, root.fields)

    @property
    def spark_type(self) -> StructType:
        return struct_type(self.fields)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def leaves(self) -> Iterator[tuple[str, Field]]:
        """Iterate over the leaf (non-record) fields with their dotted paths, in schema order."""
        return _leaves(self.fields, "")

    def only(self, *paths: str) -> RecordSchema:
        """Return a reader schema pruned to the given dotted paths, so other fields are never materialized."""
        return replace(
            self, fields=_prune_fields(self.fields, [path.split(".") for path in paths])
        )


@dataclass(frozen=True)
class Registration:
    """An unparsed registered schema. Parsing is lazy, so schemas that no job requests may use any Avro type."""

    schema_id: int
    subject: str
    version: int
    text: str


class SchemaCatalog:
    """A catalog of all registered schemas. Jobs load it once at startup and look up schemas by ID or subject."""

    def __init__(self, schemas: Iterable[RecordSchema | Registration]):
        self._entries = sorted(schemas, key=lambda schema: schema.version)

    def __getitem__(self, name: int | str) -> RecordSchema:
        """Return the schema with the given ID, or the latest version of the given subject."""
        return _to_record_schema(self._find(name))

    def versions(self, name: int | str) -> list[RecordSchema]:
        """Given a subject or schema ID, return all of the subject's versions a consumer may encounter, oldest first."""
        subject = self._find(name).subject
        return [
            _to_record_schema(entry)
            for entry in self._entries
            if entry.subject == subject
        ]

    def _find(self, name: int | str) -> RecordSchema | Registration:
        for entry in reversed(self._entries):
            if name in (entry.schema_id, entry.subject):
                return entry
        raise SchemaError(f"schema {name} is not registered")


def _to_record_schema(entry: RecordSchema | Registration) -> RecordSchema:
    return (
        RecordSchema.parse(*astuple(entry))
        if isinstance(entry, Registration)
        else entry
    )


def _parse_field(declared: dict[str, Any]) -> Field:
    name = declared["name"]
    field_type = declared["type"]
    null_branch = None
    if isinstance(field_type, list):
        if len(field_type) != 2 or "null" not in field_type:
            raise SchemaError(
                f"{name}: only unions of null and one other type are supported"
            )
        null_branch = field_type.index("null")
        field_type = field_type[1 - null_branch]
    definition = field_type if isinstance(field_type, dict) else {"type": field_type}
    if definition["type"] == RECORD:
        return Field(
            name,
            RECORD,
            null_branch,
            fields=tuple(map(_parse_field, definition["fields"])),
        )
    if definition["type"] not in (LONG, STRING):
        raise SchemaError(f"{name}: type {definition['type']!r} is not supported")
    return Field(name, definition["type"], null_branch, declared.get("default"))


def _leaves(fields: Iterable[Field], prefix: str) -> Iterator[tuple[str, Field]]:
    for field in fields:
        if field.kind == RECORD:
            yield from _leaves(field.fields, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field


def _prune_fields(fields: Sequence[Field], paths: list[list[str]]) -> tuple[Field, ...]:
    unknown_names = {path[0] for path in paths} - {field.name for field in fields}
    if unknown_names:
        raise SchemaError(f"no such field: {', '.join(sorted(unknown_names))}")
    selected = []
    for field in fields:
        subpaths = [path[1:] for path in paths if path[0] == field.name]
        if subpaths:
            selected.append(
                replace(field, fields=_prune_fields(field.fields, subpaths))
                if all(subpaths)
                else field
            )
    return tuple(selected)


# Standard schemas for the raw and enriched topics. Field order is part of the wire format.
RAW_EVENT = RecordSchema(
    RAW_SCHEMA_ID,
    "clickstream.raw.events",
    1,
    (
        Field("id", LONG),
        Field("type", STRING),
        Field(
            "event",
            RECORD,
            fields=(
                Field("user_agent", STRING),
                Field("ip", STRING),
                Field("customer_id", LONG, null_branch=0),
                Field("timestamp", STRING),
                Field("page", STRING, null_branch=0),
                Field("query", STRING, null_branch=0),
                Field("product", LONG, null_branch=0),
                Field("referrer", STRING, null_branch=0),
                Field("position", LONG, null_branch=0),
            ),
        ),
    ),
)
METADATA = Field(
    "metadata",
    RECORD,
    fields=(
        Field("correlation_id", STRING),
        Field("timestamp", STRING),
        Field("schema_id", LONG),
    ),
)
ENRICHED_EVENT = RecordSchema(
    ENRICHED_SCHEMA_ID, "clickstream.latest.events", 1, (*RAW_EVENT.fields, METADATA)
)
STANDARD_CATALOG = SchemaCatalog([RAW_EVENT, ENRICHED_EVENT])
