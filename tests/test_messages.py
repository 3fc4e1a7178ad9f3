"""Tests for the Avro wire format, decode errors, schema evolution and enrichment. Corrupt payloads are synthetic."""

import json
import random
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from clickspark.functions import avro_arrays
from clickspark.functions.avro import to_arrow_struct
from clickspark.operators.enrich import enrich
from clickspark.operators.messages import (
    decode_messages,
    encode_events,
    decode_valid_records,
)
from clickspark.schemas import LONG, STRING, Field, RecordSchema, SchemaError
from tests.support import (
    AVRO_SCHEMAS,
    CATALOG,
    at,
    encode_avro,
    event,
    create_events_df,
    create_df,
    encode_confluent_avro,
    message,
    create_messages_df,
    raw_event,
    rows,
)

RAW_LAYOUT = to_arrow_struct(CATALOG[1].fields)

longs = st.integers(-(2**63), 2**63 - 1)
raw_events = st.builds(
    raw_event,
    longs,
    st.text(),
    st.text(),
    customer_id=st.none() | longs,
    page=st.none() | st.text(),
    position=st.none() | longs,
)


def encode_avro_with_java(spark, record: dict, schema: dict) -> bytes:
    """Encode a record with Spark's bundled Apache Avro library, an independent reference implementation."""
    avro = spark._jvm.org.apache.avro

    def to_avro_json(value, avro_type):
        if isinstance(avro_type, dict):
            return {
                field["name"]: to_avro_json(value[field["name"]], field["type"])
                for field in avro_type["fields"]
            }
        return (
            {avro_type[1]: value}
            if isinstance(avro_type, list) and value is not None
            else value
        )

    java_schema = avro.Schema.Parser().parse(json.dumps(schema))
    decoder = avro.io.DecoderFactory.get().jsonDecoder(
        java_schema, json.dumps(to_avro_json(record, schema))
    )
    output = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    avro.generic.GenericDatumWriter(java_schema).write(
        avro.generic.GenericDatumReader(java_schema).read(None, decoder), encoder
    )
    return bytes(output.toByteArray())


def test_encoding_matches_apache_avro(spark):
    events = [
        event(-(2**63), "é😀", customer_id=2**63 - 1, page="x" * 10_000, query=""),
        event(64, position=-1),
    ]
    expected = [
        (b"\0\0\0\0\2" + encode_avro_with_java(spark, record, AVRO_SCHEMAS[2]),)
        for record in events
    ]
    assert rows(
        encode_events(create_events_df(spark, events), CATALOG[2]), "msg_value"
    ) == sorted(expected)


def test_all_varint_widths_round_trip(spark):
    numbers = sorted(
        {
            sign * 2**bits + delta
            for bits in range(63)
            for sign in (1, -1)
            for delta in (-1, 0)
        }
    )
    events = [event(number, product=number) for number in numbers]
    events += [
        event(page="é" * (size // 2) + "x" * (size % 2))
        for size in (63, 64, 8191, 8192, 2**20 - 1, 2**20)
    ]
    values = [
        value
        for (value,) in rows(
            encode_events(create_events_df(spark, events), CATALOG[2]), "msg_value"
        )
    ]
    assert values == sorted(encode_confluent_avro(record, 2) for record in events)

    decoded_df = decode_messages(
        create_messages_df(spark, map(message, range(len(values)), values)),
        [CATALOG[2]],
    )
    assert all(
        encode_confluent_avro(row.record.asDict(True), 2) == row.msg_value
        for row in decoded_df.collect()
    )


def test_record_with_null_required_field_encodes_to_null(spark):
    events = [event(ip=None), event() | {"metadata": None}]
    assert rows(
        encode_events(create_events_df(spark, events), CATALOG[2]), "msg_value"
    ) == [(None,), (None,)]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(raw_events, st.integers(0, 40)), max_size=8))
def test_truncated_bodies_do_not_affect_valid_records(cases):
    encoded = [encode_avro(record, AVRO_SCHEMAS[1]) for record, _ in cases]
    truncated = [
        body[: max(0, len(body) - 1 - trim_bytes)]
        for body, (_, trim_bytes) in zip(encoded, cases)
    ]
    bodies = pa.array(
        [
            b"skipped",
            *(body for pair in zip(truncated, encoded) for body in pair),
            None,
        ],
        pa.binary(),
    )[1:]
    expected = [*(value for record, _ in cases for value in (None, record)), None]
    assert avro_arrays.decode(bodies, RAW_LAYOUT, RAW_LAYOUT).to_pylist() == expected


def test_random_corruption_does_not_fail_batch():
    rng = random.Random(1)
    body = encode_avro(raw_event(2**40, page="é😀", product=5), AVRO_SCHEMAS[1])
    corrupted = [
        bytes(rng.randrange(256) if rng.random() < 0.03 else byte for byte in body)
        for _ in range(3000)
    ]
    batch_results = avro_arrays.decode(
        pa.array(corrupted), RAW_LAYOUT, RAW_LAYOUT
    ).to_pylist()
    per_row_results = [
        avro_arrays.decode(pa.array([value]), RAW_LAYOUT, RAW_LAYOUT)[0].as_py()
        for value in corrupted[:300]
    ]
    assert batch_results[:300] == per_row_results
    assert 0 < batch_results.count(None) < len(batch_results)


def test_reports_first_decode_error_per_message(spark):
    valid_value = encode_confluent_avro(raw_event(page="xx"), 1)
    cases = [
        (None, "null_value"),
        (b"\1\0\0\0", "short_frame"),
        (b"\1\0\0\0\x09", "bad_magic"),
        (b"\0\0\0\0\2" + valid_value[5:], "unknown_schema"),
        (valid_value[:5], "bad_body"),
        (valid_value[:-1] + b"\4", "bad_body"),
        (valid_value[:6] + b"\1" + valid_value[7:], "bad_body"),
        (valid_value[:5] + b"\xff" * 9 + b"\2" + valid_value[6:], "bad_body"),
        (valid_value.replace(b"xx", b"\xc0\x80"), "bad_body"),
        (valid_value + b"\xff trailing bytes", None),
    ]
    messages_df = create_messages_df(
        spark, [message(offset, value) for offset, (value, _) in enumerate(cases)]
    )
    expected = [(offset, error) for offset, (_, error) in enumerate(cases)]
    for reader_schema in (None, CATALOG[3].only("event.channel")):
        assert (
            rows(
                decode_messages(messages_df, CATALOG.versions(1), reader_schema),
                "msg_offset",
                "error",
            )
            == expected
        )


def test_fail_fast_reports_partition_and_offset_despite_column_pruning(spark):
    valid_messages = [message(1, encode_confluent_avro(raw_event(), 1))]
    assert (
        decode_messages(
            create_messages_df(spark, valid_messages), [CATALOG[1]], fail_fast=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="partition 0, offset 7: short_frame"):
        decode_messages(
            create_messages_df(spark, [*valid_messages, message(7, b"")]),
            [CATALOG[1]],
            fail_fast=True,
        ).count()


def test_older_schema_versions_use_latest_schema_defaults(spark):
    values = [
        encode_confluent_avro(raw_event(1), 1),
        encode_confluent_avro(raw_event(2, channel="app", quantity=3), 3),
    ]
    records_df = decode_valid_records(
        create_messages_df(spark, map(message, range(2), values)), CATALOG.versions(1)
    )
    assert rows(records_df, "id", "event.channel", "event.quantity") == [
        (1, "web", None),
        (2, "app", 3),
    ]


@pytest.mark.parametrize(
    "fields", [(Field("id", LONG), Field("new", STRING)), (Field("id", STRING),)]
)
def test_incompatible_schema_version_is_rejected_at_planning_time(spark, fields):
    with pytest.raises(SchemaError):
        decode_messages(
            create_messages_df(spark, []),
            [CATALOG[1], replace(CATALOG[3], fields=fields)],
        )


def test_custom_nested_schema_round_trips(spark):
    inner_schema = {
        "type": "record",
        "name": "Inner",
        "fields": [{"name": "n", "type": ["long", "null"]}],
    }
    outer_schema = {
        "type": "record",
        "name": "Outer",
        "fields": [{"name": "inner", "type": ["null", inner_schema]}],
    }
    schema = RecordSchema.parse(2**32 - 1, "other", 1, json.dumps(outer_schema))
    records = [{"inner": None}, {"inner": {"n": 5}}, {"inner": {"n": None}}]
    values = [
        row.msg_value
        for row in encode_events(
            create_df(spark, schema.spark_type, records), schema
        ).collect()
    ]
    assert values == [
        b"\0\xff\xff\xff\xff" + encode_avro(record, outer_schema) for record in records
    ]
    decoded_df = decode_messages(
        create_messages_df(spark, map(message, range(3), values)), [schema]
    )
    assert [
        row.record.asDict(True) for row in decoded_df.orderBy("msg_offset").collect()
    ] == records


def test_enrichment_adds_source_message_metadata(spark):
    value = encode_confluent_avro(raw_event(channel="app"), 3)
    header_name = "X-Correlation-ID"
    messages = [
        message(
            0,
            value,
            [(header_name, "old"), (header_name, "new")],
            time=at(seconds=7, milliseconds=120),
        ),
        message(1, value, [(header_name, "")], time=at(seconds=10)),
        message(2, value, [(header_name.lower(), "other")]),
        message(3, None),
    ]
    enriched_df = enrich(
        create_messages_df(spark, messages), CATALOG.versions(1), CATALOG[2]
    )
    assert rows(enriched_df, "msg_offset", "error", "record.metadata") == [
        (0, None, ("new", "2024-12-30 12:00:07.12", 3)),
        (1, None, ("", "2024-12-30 12:00:10", 3)),
        (2, "missing_correlation_id", None),
        (3, "null_value", None),
    ]


def test_projection_skips_copying_unselected_strings_but_detects_invalid_utf8(
    monkeypatch,
):
    original_fn = avro_arrays._BatchReader._checked
    copied = []
    monkeypatch.setattr(
        avro_arrays._BatchReader,
        "_checked",
        lambda *args: copied.extend(args[1].to_pylist()) or original_fn(*args),
    )
    valid_body = encode_avro(
        raw_event(time="now", customer_id=7, page="/cafe"), AVRO_SCHEMAS[1]
    )
    bodies = pa.array([valid_body, valid_body.replace(b"cafe", b"caf\xff")])
    projected_schema = to_arrow_struct(
        CATALOG[1].only("event.customer_id", "event.timestamp").fields
    )
    decoded = avro_arrays.decode(bodies, RAW_LAYOUT, projected_schema)
    assert decoded.to_pylist() == [
        {"event": {"customer_id": 7, "timestamp": "now"}},
        None,
    ]
    assert copied == [b"now", b"now", b"/caf\xff"]
