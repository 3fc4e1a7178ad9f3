"""Tests for validation and routing of requests and event files. Malformed inputs are synthetic."""

import json

import pytest

from clickspark.jobs import ingest as jobs
from clickspark.operators import ingest
from clickspark.sources.inputs import read_event_files, read_requests, write_event_files
from clickspark.sources.topics import FolderTopic
from tests.support import (
    CATALOG,
    UnavailableTopic,
    create_df,
    encode_confluent_avro,
    decode_headers,
    raw_event,
    create_requests_df,
    rows,
)

VALID_EVENT_JSON = json.dumps(raw_event())


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/raw"), FolderTopic(
        spark, f"{tmp_path}/invalid"
    )


def test_request_body_must_be_a_single_json_array(spark):
    valid = ["[]", " \n[1]\t", f"[{VALID_EVENT_JSON}]"]
    invalid = [
        None,
        "",
        VALID_EVENT_JSON,
        "null",
        '"[]"',
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[1] junk",
        "[1]]",
        "[1],[2]",
        "[1][2]",
    ]
    responses_df = ingest.answers(
        ingest.validate_requests(create_requests_df(spark, valid + invalid), CATALOG[1])
    )
    expected = [("OK", None)] * len(valid) + [
        ("error", "Payload must be a JSON array.")
    ] * len(invalid)
    assert [
        row[1:] for row in rows(responses_df, "request_id", "status", "message")
    ] == expected


def test_reports_first_validation_error_in_schema_order(spark):
    cases = {
        "null": "$: expected record",
        json.dumps(VALID_EVENT_JSON): "$: expected record",
        "{}": "id: missing",
        **{
            f'{{"id": {invalid_id}}}': "id: expected long"
            for invalid_id in ('"1"', "1.0", "1e2", "true", "null", 2**63)
        },
        '{"id": 1, "type": 5}': "type: expected string",
        '{"id": 1, "type": ""}': "event: missing",
        '{"id": 1, "type": "", "event": []}': "event: expected record",
        VALID_EVENT_JSON.replace(
            "user_agent", "user-agent"
        ): "event.user_agent: missing",
        VALID_EVENT_JSON.replace(
            '"customer_id": null', '"customer_id": "5"'
        ): "event.customer_id: expected long",
        VALID_EVENT_JSON.replace(
            '"id": 1', '"id": 1, "id": "last"'
        ): "id: expected long",
        VALID_EVENT_JSON.replace('"id": 1', '"id": "first", "ID": [], "id": 1'): None,
    }
    validated_df = ingest.validate(
        ingest.split_requests(create_requests_df(spark, [f"[{','.join(cases)}]"])),
        CATALOG[1],
    )
    assert rows(validated_df, "pos", "error") == list(enumerate(cases.values()))


def test_missing_field_uses_schema_default(spark):
    bodies = [
        json.dumps(
            [raw_event(1), raw_event(2, channel="app"), raw_event(3, channel=None)]
        )
    ]
    events_df = ingest.valid_events(create_requests_df(spark, bodies), CATALOG[3])
    assert rows(events_df, "id", "event.channel") == [(1, "web"), (2, "app")]


def test_accepted_and_rejected_events_share_request_correlation_id(spark, topics):
    raw_topic, invalid_topic = topics
    jobs.ingest_requests(
        create_requests_df(spark, [f'[{VALID_EVENT_JSON}, {{"id": 1.0}}]', "{}"]),
        raw_topic,
        invalid_topic,
        CATALOG[1],
        "one",
    )
    (accepted,), (rejected,) = (
        raw_topic.read().collect(),
        invalid_topic.read().collect(),
    )
    ((header_name, correlation_id),) = decode_headers(accepted)
    assert (header_name, accepted.msg_key, accepted.msg_value) == (
        "X-Correlation-ID",
        None,
        encode_confluent_avro(raw_event(), 1),
    )
    assert decode_headers(rejected) == [
        (header_name, correlation_id),
        ("X-Error-Message", "id: expected long"),
    ]
    assert repr(json.loads(rejected.msg_value)) == "{'id': 1.0}"


def test_failed_write_is_not_dead_lettered_and_retry_is_idempotent(spark, topics):
    raw_topic, invalid_topic = topics
    requests_df = create_requests_df(spark, [f"[{VALID_EVENT_JSON}, 5]"])
    with pytest.raises(ConnectionError):
        jobs.ingest_requests(
            requests_df,
            UnavailableTopic(spark, raw_topic.path),
            invalid_topic,
            CATALOG[1],
            "one",
        )
    with pytest.raises(ConnectionError):
        jobs.ingest_requests(
            requests_df,
            raw_topic,
            UnavailableTopic(spark, invalid_topic.path),
            CATALOG[1],
            "one",
        )
    jobs.ingest_requests(requests_df, raw_topic, invalid_topic, CATALOG[1], "one")
    (accepted,), (rejected,) = (
        raw_topic.read().collect(),
        invalid_topic.read().collect(),
    )
    assert rejected.msg_value == b"5"
    assert decode_headers(accepted)[0] == decode_headers(rejected)[0]


def test_plain_event_files_are_loaded_line_by_line(spark, topics, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a b+c.jsonl").write_text(
        f"{VALID_EVENT_JSON}\n\n# comment\n[{VALID_EVENT_JSON}]\r\n  {VALID_EVENT_JSON}"
    )
    (input_dir / "other.jsonl").write_text(f"{VALID_EVENT_JSON[:-1]}\n")
    counts = jobs.ingest_event_files(
        spark, str(input_dir), *topics, CATALOG[1], "files"
    )
    assert counts == jobs.LineCounts(accepted=2, rejected=1, skipped=3)
    assert (
        rows(topics[0].read("file_name string"), "file_name") == [("a b+c.jsonl",)] * 2
    )


def test_write_event_files_preserves_line_order(spark, tmp_path):
    lines = [("big", line_no, f"line {line_no}") for line_no in range(200, 0, -1)] + [
        ("small", 1, "")
    ]
    write_event_files(
        create_df(spark, "file_name string, line_no long, line_text string", lines),
        f"{tmp_path}/out",
    )
    part_files = sorted((tmp_path / "out" / "file_name=big").glob("part-*"))
    assert "".join(path.read_text() for path in part_files).splitlines() == [
        f"line {n}" for n in range(1, 201)
    ]
    reloaded_df = read_event_files(spark, f"{tmp_path}/out")
    assert rows(reloaded_df, "file_name", "line_text") == sorted(
        (name, text) for name, _, text in lines
    )


def test_reads_each_text_file_as_one_request(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps([raw_event(1), raw_event(2)], indent=2)
    )
    (tmp_path / "two.json").write_text(json.dumps([raw_event(3)]))
    events_df = ingest.valid_events(
        read_requests(spark, str(tmp_path), "text"), CATALOG[1]
    )
    assert rows(events_df, "id", "pos") == [(1, 0), (2, 1), (3, 0)]
    assert len(set(rows(events_df, "request_id"))) == 2


def test_unpaired_surrogate_escapes_do_not_fail_ingestion(spark):
    record = raw_event(page="\ud83d😀\\ud800\ude00") | {
        "\ud800": 1,
        "\ud801": 2,
        "?": 3,
    }
    events_df = ingest.valid_events(
        create_requests_df(spark, [json.dumps([record] * 2000)]), CATALOG[1]
    )
    assert rows(events_df, "event.page") == [("?😀\\ud800?",)] * 2000


def collect_routing_results(spark, bodies):
    """Return each request's list of (error, msg_value) pairs, or None for a rejected request."""
    validated_df = ingest.validate_requests(
        create_requests_df(spark, bodies), CATALOG[1]
    )
    results = rows(
        validated_df, "request_id", "pos", "batch_size", "error", "msg_value"
    )
    rejected_ids = {
        request_id for request_id, _, batch_size, *_ in results if batch_size is None
    }
    return [
        None if n in rejected_ids else [row[3:] for row in results if row[0] == n]
        for n in range(len(bodies))
    ]


OVERSIZED_JSON_VALUES = [
    "1" * 1001,
    "-0." + "1" * 2000,
    "[" * 999 + "]" * 999,
    '{"a": [' * 1300 + '"]"' + "]}" * 1300,
]
OVERSIZED_JSON_VALUES += [json.dumps({"k" * 50_001: 1, "é" * 50_001: "7" * 2000})]


def test_element_exceeding_parser_limits_is_validated_independently(spark):
    results = collect_routing_results(
        spark,
        [
            f" [{VALID_EVENT_JSON}, {element} ,{VALID_EVENT_JSON}]"
            for element in OVERSIZED_JSON_VALUES
        ],
    )
    for element, (first, (error, payload), last) in zip(
        OVERSIZED_JSON_VALUES, results, strict=True
    ):
        assert first == last == (None, encode_confluent_avro(raw_event(), 1))
        assert (error, payload.decode()) == (
            "id: missing" if element[0] == "{" else "$: expected record",
            element,
        )


def test_oversized_value_in_unknown_field_is_ignored(spark):
    record = raw_event(page="7" * 60_000)
    bodies = [
        f'[{json.dumps(record)[:-1]}, "more": {value}}}]'
        for value in (*OVERSIZED_JSON_VALUES, '"' + "x" * 20_000_001 + '"')
    ]
    assert collect_routing_results(spark, bodies) == [
        [(None, encode_confluent_avro(record, 1))]
    ] * len(bodies)


def test_malformed_oversized_body_rejects_entire_request(spark):
    malformed = [
        "0" * 1001,
        "[" * 1200 + "1,]" + "]" * 1199,
        "[" * 1200 + "}" + "]" * 1199,
        "[" * 1200 + "]" * 1199,
    ]
    malformed += [
        "[" * 1200 + "]" * 1201,
        '{"' + "k" * 50_001 + '\\x": 1}',
        "1" * 1001 + "]" * 500 + "[" * 500,
    ]
    assert collect_routing_results(
        spark, [f"[{VALID_EVENT_JSON}, {element}]" for element in malformed]
    ) == [None] * len(malformed)


@pytest.mark.parametrize("depth", [1, 30])
def test_dead_letter_preserves_original_payload(spark, depth):
    elements = [
        "1e999",
        "9007199254740993.0",
        r'"a\ud800b"',
        "null",
        r'"\"],\\"',
        '{ "b" : 1.50,\n"a":[{}, ","] }',
    ]
    elements.append("[ " * depth + "1, 2" + "]" * depth)
    (dead_letters,) = collect_routing_results(
        spark, ["\n[ " + " ,\t".join(elements) + " ] "]
    )
    assert [payload.decode() for _, payload in dead_letters] == elements


@pytest.mark.parametrize("parts", [1, 4])
def test_byte_order_mark_is_preserved_across_part_file_boundaries(
    spark, tmp_path, parts
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", parts)
    lines = [
        (name, line_no, "\ufeff" + VALID_EVENT_JSON)
        for name in "ab"
        for line_no in range(1, 200)
    ]
    write_event_files(
        create_df(session, "file_name string, line_no long, line_text string", lines),
        f"{tmp_path}/out",
    )
    assert rows(read_event_files(spark, f"{tmp_path}/out"), "line_text") == [
        ("\ufeff" + VALID_EVENT_JSON,)
    ] * len(lines)
