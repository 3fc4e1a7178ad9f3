"""Column functions for Avro encoding, decoding and schema evolution.

These functions replace Spark's `from_avro` and `to_avro`, which need a package that PySpark does not
ship. Encoding is a native Spark expression. Decoding cannot be, because each field's offset depends
on the preceding fields, so it runs as an Arrow UDF on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickspark.functions import avro_arrays
from clickspark.schemas import (
    LONG,
    RECORD,
    Field,
    RecordSchema,
    SchemaError,
    struct_type,
)

# Pickle by value so that executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(avro_arrays)

# Avro encodings of union branch indexes 0 and 1.
_UNION_BRANCH_TAGS = ("X'00'", "X'02'")


def decode_record(
    payload: Column, writer_schema: RecordSchema, reader_schema: RecordSchema
) -> Column:
    """Decode the fields common to the writer and reader schemas. Return null if any part of the record is malformed."""
    # A struct needs at least one field, even if every reader field comes from a default.
    shared_fields = (
        _shared_fields(writer_schema.fields, reader_schema.fields)
        or writer_schema.fields[:1]
    )
    writer_type = to_arrow_struct(writer_schema.fields)
    projection = to_arrow_struct(shared_fields)

    def decode_avro(payloads: pa.Array) -> pa.Array:
        return avro_arrays.decode(payloads, writer_type, projection)

    # Catalyst inlines a deterministic UDF into every filter on its result, which would evaluate it repeatedly.
    return F.arrow_udf(decode_avro, struct_type(shared_fields)).asNondeterministic()(
        payload
    )


def encode_record(column_name: str, schema: RecordSchema) -> Column:
    """Encode the named struct column as Avro. Return null if the struct or any required field is null."""
    return F.expr(_encode_record_sql(f"`{column_name}`", schema.fields))


def evolve_record(
    record: Column, writer_fields: Sequence[Field], reader_fields: Sequence[Field]
) -> Column:
    """Project a record onto another schema version: match fields by name, drop extra fields and fill defaults."""
    writer_fields_by_name = {field.name: field for field in writer_fields}
    columns = []
    for field in reader_fields:
        writer_field = writer_fields_by_name.get(field.name)
        if writer_field is None:
            if not field.may_be_absent:
                raise SchemaError(
                    f"{field.name} is new and has no default, so older records cannot be read"
                )
            value = F.lit(field.default).cast(field.spark_type)
        elif writer_field.kind != field.kind:
            raise SchemaError(
                f"{field.name} changed from {writer_field.kind} to {field.kind}"
            )
        elif field.kind == RECORD:
            value = evolve_record(record[field.name], writer_field.fields, field.fields)
        else:
            value = record[field.name]
        columns.append(value.alias(field.name))
    return F.when(record.isNotNull(), F.struct(*columns))


def to_arrow_struct(fields: Sequence[Field]) -> pa.StructType:
    """Convert record fields to the Arrow struct type that `avro_arrays` expects."""
    return pa.struct(
        pa.field(
            field.name,
            _to_arrow_type(field),
            field.nullable,
            (
                {avro_arrays.NULL_BRANCH: str(field.null_branch)}
                if field.nullable
                else None
            ),
        )
        for field in fields
    )


def _to_arrow_type(field: Field) -> pa.DataType:
    if field.kind == RECORD:
        return to_arrow_struct(field.fields)
    return pa.int64() if field.kind == LONG else pa.string()


def _shared_fields(
    writer_fields: Sequence[Field], reader_fields: Sequence[Field]
) -> tuple[Field, ...]:
    reader_fields_by_name = {field.name: field for field in reader_fields}
    return tuple(
        replace(
            field,
            fields=_shared_fields(
                field.fields, reader_fields_by_name[field.name].fields
            )
            or field.fields[:1],
        )
        for field in writer_fields
        if field.name in reader_fields_by_name
    )


def _encode_record_sql(record_sql: str, fields: Sequence[Field]) -> str:
    encoded = ", ".join(
        _encode_field_sql(f"{record_sql}.`{field.name}`", field) for field in fields
    )
    return f"if({record_sql} is null, null, concat({encoded}))"


def _encode_field_sql(value: str, field: Field) -> str:
    if field.kind == RECORD:
        encoded = _encode_record_sql(value, field.fields)
    elif field.kind == LONG:
        encoded = _encode_varint_sql(
            f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))", 5
        )
    else:
        encoded = f"concat({_encode_varint_sql(f'shiftleft(bigint(octet_length({value})), 1)', 2)}, binary({value}))"
    if not field.nullable:
        return encoded
    null_tag, value_tag = (
        _UNION_BRANCH_TAGS[branch]
        for branch in (field.null_branch, 1 - field.null_branch)
    )
    return f"if({value} is null, {null_tag}, concat({value_tag}, {encoded}))"


def _encode_varint_sql(zigzag_sql: str, num_unrolled_bytes: int) -> str:
    """Build SQL for a varint: seven bits per byte, lowest first, with a continuation bit on all but the last byte.

    The first `num_unrolled_bytes` bytes cover typical values and are unrolled; a lambda encodes the rest.
    The lambda also keeps the projection out of whole-stage code generation, where the encoder would
    become a single method too large for the JVM to compile and run ten times slower.
    """

    def encode_byte(bits: str) -> str:
        return f"unhex(hex(if(({bits} & -128) = 0, {bits}, {bits} & 127 | 128)))"

    def emit_if_bits_remain(shift: int | str, encoded: str) -> str:
        return f"if(shiftrightunsigned({zigzag_sql}, {shift}) = 0, X'', {encoded})"

    def encode_byte_at(shift: int | str) -> str:
        return emit_if_bits_remain(
            shift, encode_byte(f"shiftrightunsigned({zigzag_sql}, {shift})")
        )

    unrolled_bytes = [
        encode_byte(zigzag_sql),
        *(encode_byte_at(7 * index) for index in range(1, num_unrolled_bytes)),
    ]
    shift = 7 * num_unrolled_bytes
    tail_sql = f"aggregate(sequence({shift}, 63, 7), X'', (done, shift) -> concat(done, {encode_byte_at('shift')}))"
    return (
        f"concat({', '.join(unrolled_bytes)}, {emit_if_bits_remain(shift, tail_sql)})"
    )
