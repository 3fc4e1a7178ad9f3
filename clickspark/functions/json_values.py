"""Validate parsed JSON values (variants) against a record schema using only Spark expressions.

`from_json` cannot validate types, because it coerces numbers and objects to strings. A variant preserves
the type that the client sent. `extract_fields` splits an object into one variant per declared
field, and the other functions operate on the resulting struct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from clickspark.schemas import LONG, RECORD, STRING, Field

# The `schema_of_variant` type name for each field type. 1.0, 1e2 and 2^63 are not BIGINT.
_VARIANT_TYPES = {LONG: "BIGINT", STRING: "STRING", RECORD: "OBJECT"}

# JSON type names keyed by the first three letters of the variant type. All other types are numbers.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "long",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def json_type(value: Column) -> Column:
    """Return the variant's JSON type: null, boolean, long, number, string, array or object."""
    type_names = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(
        type_names[F.substring(F.schema_of_variant(value), 1, 3)], F.lit("number")
    )


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to long or string without coercion. Return null if its JSON type does not match."""
    return F.when(
        F.schema_of_variant(value) == _VARIANT_TYPES[data_type],
        value.try_cast(data_type),
    )


def extract_fields(value: Column, fields: Sequence[Field]) -> Column:
    """Return a struct with a variant for each declared field that is present, or null if the value is not an object."""
    return value.try_cast(_variant_struct(fields))


def faults(value: Column, extracted: Column, fields: Sequence[Field]) -> list[Column]:
    """Return one column per possible violation, in schema order: a message like 'event.ip: missing', or null."""
    return [
        F.when(extracted.isNull(), "$: expected record"),
        *_field_violations(value, extracted, fields, ""),
    ]


def conform_to_schema(extracted: Column, fields: Sequence[Field]) -> Column:
    """Cast the extracted fields of a valid value to a typed record, using defaults for missing fields."""
    columns = []
    for field in fields:
        field_value = extracted[field.name]
        value = (
            conform_to_schema(field_value, field.fields)
            if field.kind == RECORD
            else field_value.try_cast(field.kind)
        )
        if field.default is not None:
            value = F.when(field_value.isNull(), F.lit(field.default)).otherwise(value)
        columns.append(value.alias(field.name))
    return F.when(extracted.isNotNull(), F.struct(*columns))


def _variant_struct(fields: Sequence[Field]) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                _variant_struct(field.fields) if field.fields else VariantType(),
            )
            for field in fields
        ]
    )


def _field_violations(
    root: Column, parent: Column, fields: Sequence[Field], prefix: str
) -> Iterator[Column]:
    for field in fields:
        path = prefix + field.name
        field_value = parent[field.name]
        if field.kind == RECORD:
            # The struct is null for both a missing record and a type mismatch; the root variant distinguishes them.
            raw_value = F.try_variant_get(root, f"$.{path}", "variant")
            yield F.when(
                field_value.isNull(), _check_field(parent, raw_value, field, path)
            )
            yield from _field_violations(root, field_value, field.fields, f"{path}.")
        else:
            yield _check_field(parent, field_value, field, path)


def _check_field(parent: Column, value: Column, field: Field, path: str) -> Column:
    # Keep this expression small: the JVM does not JIT-compile a generated method larger than 8,000 bytes.
    allowed_types = [_VARIANT_TYPES[field.kind], *(["VOID"] if field.nullable else [])]
    error = F.when(
        ~F.schema_of_variant(value).isin(allowed_types),
        f"{path}: expected {field.kind}",
    )
    return (
        error
        if field.may_be_absent
        else error.when(value.isNull() & parent.isNotNull(), f"{path}: missing")
    )
