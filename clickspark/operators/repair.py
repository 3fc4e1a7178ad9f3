"""Repair the two most common client errors in dead letters: hyphenated keys and quoted numbers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.headers import CORRELATION_ID, get_header_text
from clickspark.functions.json_values import extract_fields, strict_cast
from clickspark.operators.ingest import parse_json, validate
from clickspark.operators.messages import framed_record
from clickspark.operators.rows import compute_once
from clickspark.schemas import LONG, RECORD, STRING, Field, RecordSchema

NOT_JSON = "not_json"
INVALID = "invalid"
REPLAYED = "replayed"


def parse_dead_letters(dead_letters: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse each dead letter into `element` and extract its schema fields, with hyphenated variants, into `sent`."""
    parsed = parse_json(dead_letters, F.col("msg_value").cast("string"), "element")
    return compute_once(
        parsed,
        "sent",
        extract_fields(F.col("element"), _expand_name_variants(schema.fields)),
    )


def repair_dead_letters(dead_letters: DataFrame, schema: RecordSchema) -> DataFrame:
    """Repair and revalidate each dead letter.

    Adds `correlation_id` and an `outcome` of replayed (the framed event is in `repaired_value`),
    invalid (the first remaining validation error is in `error`) or not_json.
    """
    validated = validate(
        parse_dead_letters(dead_letters, schema),
        schema,
        _repair_record(F.col("sent"), schema.fields),
    )
    outcome = (
        F.when(F.isnull("element"), NOT_JSON)
        .when(F.isnull("error"), REPLAYED)
        .otherwise(INVALID)
    )
    return validated.select(
        *dead_letters.columns,
        get_header_text(F.col("headers"), CORRELATION_ID).alias("correlation_id"),
        outcome.alias("outcome"),
        "error",
        framed_record(schema).alias("repaired_value"),
    )


def field_name_variants(name: str) -> list[str]:
    """Return a field's declared name, followed by its hyphenated form if different."""
    return list(dict.fromkeys([name, name.replace("_", "-")]))


def _expand_name_variants(fields: Sequence[Field]) -> tuple[Field, ...]:
    return tuple(
        replace(field, name=name, fields=_expand_name_variants(field.fields))
        for field in fields
        for name in field_name_variants(field.name)
    )


def _repair_record(raw_record: Column, fields: Sequence[Field]) -> Column:
    columns = []
    for field in fields:
        # A JSON null is a non-null variant, so the declared key takes precedence whenever it is present.
        value = F.coalesce(
            *(raw_record[name] for name in field_name_variants(field.name))
        )
        if field.kind == RECORD:
            value = _repair_record(value, field.fields)
        elif field.kind == LONG:
            number = F.regexp_extract(
                strict_cast(value, STRING), r"\A-?[0-9]+\z", 0
            ).try_cast("long")
            value = F.coalesce(number.cast("variant"), value)
        columns.append(value.alias(field.name))
    return F.when(raw_record.isNotNull(), F.struct(*columns))
