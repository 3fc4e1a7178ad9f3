"""Tests for schema parsing, projection and lookup."""

import json

import pytest

from clickspark.schemas import ENRICHED_EVENT, RAW_EVENT, RecordSchema, SchemaError
from clickspark.sources.captures import read_catalog
from tests.support import CATALOG


def make_single_field_schema(field_type) -> str:
    return json.dumps(
        {"type": "record", "name": "R", "fields": [{"name": "x", "type": field_type}]}
    )


def test_builtin_schemas_match_registered_schemas(spark, data_root):
    catalog = read_catalog(spark, f"{data_root}/sf0.001")
    assert (catalog[1], catalog[2]) == (RAW_EVENT, ENRICHED_EVENT)


def test_versions_returns_schemas_for_same_subject():
    assert [schema.schema_id for schema in CATALOG.versions(3)] == [1, 3]
    assert [schema.schema_id for schema in CATALOG.versions(2)] == [2]
    with pytest.raises(SchemaError, match="not registered"):
        CATALOG.versions(9)


def test_projection_preserves_schema_field_order():
    projected_schema = ENRICHED_EVENT.only(
        "metadata", "event.timestamp", "event.customer_id"
    )
    paths = [path for path, _ in projected_schema.leaves()]
    assert paths[:3] == [
        "event.customer_id",
        "event.timestamp",
        "metadata.correlation_id",
    ]
    with pytest.raises(SchemaError, match="no such field: colour"):
        ENRICHED_EVENT.only("event.colour")


@pytest.mark.parametrize(
    "field_type",
    ["double", ["long", "string"], ["null", "long", "string"], {"type": "array"}],
)
def test_parse_rejects_unsupported_types(field_type):
    with pytest.raises(SchemaError):
        RecordSchema.parse(1, "subject", 1, make_single_field_schema(field_type))


def test_null_may_be_either_branch_of_a_union():
    schemas = (
        RecordSchema.parse(1, "s", 1, make_single_field_schema(union))
        for union in (["null", "long"], ["long", "null"])
    )
    assert [schema.fields[0].null_branch for schema in schemas] == [0, 1]
