"""Generate a small synthetic capture with many ties, boundary values and corrupt records."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from clickspark.sources.captures import TABLES
from tests.support import (
    SCHEMA_ROWS,
    create_arrow_table,
    at,
    event,
    encode_confluent_avro,
    message,
    raw_event,
)

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

_EVENT_TYPES = ["page_view"] * 8 + [
    "search",
    "search_click",
    "add_to_cart",
    "placed_order",
] * 2
_EVENT_TYPES += ["remove_from_cart", "Page_View", "page_view ", ""]
_CUSTOMER_IDS = [
    7,
    7,
    7,
    7,
    None,
    None,
    None,
    0,
    -1,
    2**53 + 1,
    2**53,
    LONG_MAX,
    LONG_MIN,
]
_PAGES = [
    "https://shop.example/",
    "https://shop.example/?a#b",
    "/a",
    "/a#x?y",
    "/A",
    "/a/",
]
_PAGES += ["/é", "/😀", "/￿", "", None]
_SEARCH_QUERIES = [
    " Oak\t\r\nStool ",
    "oak stool",
    "oak\u00a0stool",
    "ΟΔΟΣ",
    "İz",
    "",
    " \n",
    None,
]
_REFERRERS = [
    "https://Find.example:80/x",
    "x://b.example?y://c",
    "https://SHOP.example/",
    "://",
    "junk",
    None,
    None,
]
_INVALID_TIMESTAMPS = [
    "",
    "unset",
    "12:30:00",
    "2024-02-30",
    "2024-12-30T24:00:00",
    "2024-12-30T12:00",
]
_INVALID_TIMESTAMPS += ["2024-12-30\n", "😀" * 11]
_FILE_NAMES = ["a.jsonl", "_b c+%20é.json.gz", "007"]
_EDGE_CASE_TIMESTAMPS = [
    "2024-12-31",
    "1969-12-31T23:59:59.9999999",
    "2036-01-01 00:00:00Z",
    "2024-12-31T23:30:00-02:30",
]
_HEADERS = [
    None,
    [],
    [("X-Correlation-ID", "a")],
    [("X-Correlation-ID", "b"), ("X-Error-Message", "'x' and 'y' aren't ok")],
    [("X-Correlation-ID", "a"), ("X-Error-Message", ""), ("X-Correlation-ID", "é")],
    [("X-Correlation-ID", "a"), ("X-Correlation-ID", None)],
    [("x-correlation-id", "a"), ("", "")],
    [("X-Correlation-ID", "")],
]
_MISTYPED_JSON_VALUES = [
    "null",
    "true",
    "1.0",
    "1e2",
    '"7"',
    '"-007"',
    '"7 "',
    f'"{2**63}"',
    str(2**63),
    "-0",
    "[]",
    "{}",
    "5",
]


def write_capture(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a capture with the standard schemas. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        records = SCHEMA_ROWS if name == "schema_versions" else tables.get(name, [])
        pq.write_table(create_arrow_table(records, columns), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(900)]
    burst_events = [
        event(n, time=at(seconds=2 * n), ip=ip)
        for ip, size in [("fast", 30), ("slow", 29)]
        for n in range(size)
    ]
    redelivered_events = [
        row | {"metadata": _random_event(rng)["metadata"]} for row in events[:60]
    ]
    return {
        "latest_events": events
        + events[:40]
        + redelivered_events
        + burst_events
        + burst_events,
        "collect_requests": [
            {
                "request_id": i - 5,
                "received_at": _random_record_time(rng),
                "body": _random_request_body(rng),
            }
            for i in range(150)
        ],
        "event_lines": [
            {
                "file_name": rng.choice(_FILE_NAMES),
                "line_no": line_no,
                "line_text": _random_json_line(rng),
            }
            for line_no in range(1, 200)
        ],
        "raw_messages": list(
            _messages(
                rng, (_random_message_value(rng, row, [1, 3]) for row in events[:200])
            )
        ),
        "enriched_messages": list(
            _messages(
                rng,
                (
                    _random_message_value(rng, row, [2])
                    for row in events[:150] + redelivered_events
                ),
            )
        ),
        "invalid_messages": list(
            _messages(
                rng,
                [
                    None,
                    b"\x00\n\xe2\x80\xa8",
                    *(_random_json_line(rng).encode() for _ in range(200)),
                ],
            )
        ),
        "unique_user_messages": [
            row
            | {
                "msg_key": rng.choice(
                    [b"", b"2024-12-30", b"2024-12-31", b"unset", b"a", b"b", b"c"]
                )
            }
            for row in _messages(rng, (_random_update(rng) for _ in range(80)))
        ],
    }


def _random_boundary_time(rng: random.Random):
    """Return a timestamp within one microsecond of a 10-minute mark, so that boundaries are often hit exactly."""
    days = rng.choice([-29, -28, -15, -8, -7, 0, 0, 0, 0, 1, 1, 2, 5, 7, 8, 14])
    return at(
        days=days,
        minutes=10 * rng.choice([*range(8), 71, 72, -72]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_record_time(rng: random.Random):
    return at(
        hours=rng.choice([0, 1, 35, 36]),
        minutes=15 * rng.randrange(4),
        milliseconds=rng.choice([0, -1, 120]),
    )


def _random_event(rng: random.Random) -> dict:
    event_time = _random_boundary_time(rng)
    customer_id = rng.choice(_CUSTOMER_IDS)
    delay = timedelta(
        seconds=rng.choice([-1, 0, 0, 59, 60, 3600, 86400, 90000, 604800])
    )
    return event(
        rng.choice([LONG_MIN, LONG_MAX, *range(-2, 40)]),
        rng.choice(_EVENT_TYPES),
        (
            rng.choice(_INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else event_time
        ),
        arrived="unknown" if rng.random() < 0.05 else event_time + delay,
        request=rng.choice("abcdef"),
        customer_id=customer_id,
        ip=rng.choice(["", f"10.0.0.{(customer_id or rng.randrange(3)) % 3}"]),
        user_agent=rng.choice(["A/1", "A/1", "A/1", " a /2", "\tÉ", ""]),
        page=rng.choice(_PAGES),
        query=rng.choice(_SEARCH_QUERIES),
        product=rng.choice([None, None, LONG_MAX, -1, 0, 1, 2, rng.randrange(60)]),
        referrer=rng.choice(_REFERRERS),
        position=rng.choice([None, -1, 0, 1, 2, LONG_MAX]),
    )


def _random_event_json(rng: random.Random) -> str:
    """Return a random event as JSON, often with missing, wrongly typed, misspelled or duplicate fields."""

    def serialize_with_errors(fields: dict[str, str]) -> str:
        pairs = []
        for key, value in fields.items():
            variant_index = rng.randrange(40)
            bad_value = rng.choice(_MISTYPED_JSON_VALUES)
            bad_key = key.replace("_", "-") if "_" in key else key.upper()
            variants = [
                [],
                [(key, bad_value)],
                [(bad_key, value)],
                [(key, bad_value), (key, value)],
            ]
            variants += [
                [(key, value), (key, bad_value)],
                [(key, bad_value), (bad_key, value)],
                [(bad_key, bad_value)],
            ]
            pairs += (
                variants[variant_index]
                if variant_index < len(variants)
                else [(key, value)]
            )
        return "{" + ",".join(f'"{key}": {value}' for key, value in pairs) + "}"

    if rng.random() < 0.08:
        return rng.choice([*_MISTYPED_JSON_VALUES, json.dumps(json.dumps(raw_event()))])
    record = _random_event(rng)
    event_fields = {
        key: json.dumps(value, ensure_ascii=rng.random() < 0.5)
        for key, value in record["event"].items()
    }
    event_fields |= rng.choice(
        [{}, {}, {"channel": '"app"'}, {rng.choice(["channel", "quantity"]): "1.5"}]
    )
    return serialize_with_errors(
        {
            "id": str(record["id"]),
            "type": json.dumps(record["type"]),
            "event": serialize_with_errors(event_fields),
        }
    )


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    malformed = [
        "",
        " ",
        text[:-1],
        f"{text} junk",
        f"{text}]",
        f"{text},1",
        f"{text}{text}",
        f"{text[:-1]},{text[-1]}",
    ]
    return rng.choice(
        [text] * 30 + [f" \t{text} ", "[NaN]", text.replace('"', "'"), *malformed]
    )


def _random_json_line(rng: random.Random) -> str:
    return _maybe_corrupt(rng, _random_event_json(rng))


def _random_request_body(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, _random_event_json(rng)])
    return _maybe_corrupt(
        rng,
        "["
        + ",\n".join(_random_event_json(rng) for _ in range(rng.randrange(6)))
        + "]",
    )


def _random_message_value(
    rng: random.Random, record: dict, schema_ids: list[int]
) -> bytes | None:
    extra_fields = {
        "channel": rng.choice(["app", ""]),
        "quantity": rng.choice([None, 2]),
    }
    extended_record = record | {"event": record["event"] | extra_fields}
    value = encode_confluent_avro(extended_record, rng.choice(schema_ids))
    corrupted = bytearray(value)
    corrupted[rng.randrange(5, len(value))] = rng.choice([0xFF, 0x81, 0xC0])
    wrong_schema_values = [
        encode_confluent_avro(extended_record, 2 if 1 in schema_ids else 1),
        b"\0\xff\xff\xff\xff" + value[5:],
    ]
    invalid_values = [
        None,
        b"",
        value[:4],
        value[:5],
        value[:-1],
        b"\1" + value[1:],
        bytes(corrupted),
        *wrong_schema_values,
    ]
    return rng.choice([value] * 25 + [value + b"\xff", *invalid_values])


def _random_update(rng: random.Random) -> bytes | None:
    day = json.dumps(
        rng.choice(["2024-12-30", "2024-11-31", "", "2024-12-30T23:30:00-02:00", 5])
    )
    text = f'{{"TIMESTAMP": {day}, "UNIQUE_USERS": {rng.choice([1, 2, 3, LONG_MAX, *_MISTYPED_JSON_VALUES[:3]])}}}'
    return None if rng.random() < 0.15 else _maybe_corrupt(rng, text).encode()


def _messages(rng: random.Random, values) -> Iterator[dict]:
    offsets = {0: 2**16 - 20, 1: 2**16 - 20, 5: 2**40}
    for value in values:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 2**17])
        yield message(
            offsets[partition],
            value,
            rng.choice(_HEADERS),
            partition,
            _random_record_time(rng),
        )
