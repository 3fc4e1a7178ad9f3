"""Tests for the timestamp, header, message framing and text column expressions."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickspark.functions import frames, headers, text, times
from tests.support import create_df, decode_headers, message, create_messages_df


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-12-30 01:02:03.7": datetime(2024, 12, 30, 1, 2, 3, 700000),
        "2024-12-30T01:02:03.1234569Z": datetime(2024, 12, 30, 1, 2, 3, 123456),
        "2024-12-31T23:30:00-02:00": datetime(2025, 1, 1, 1, 30),
    }
    invalid = [
        "",
        "12:30:00",
        "2023-02-29",
        "2024-1-1",
        "2024-12-30T12:00",
        " 2024-12-30",
        "2024-12-30\n",
        "2024-12-30Z",
    ]
    invalid += [
        "0000-01-01",
        *(
            f"2024-12-30T{time}"
            for time in ("24:00:00", "23:59:60", "12:00:00.", "12:00:00+01")
        ),
    ]
    assert evaluate(
        spark, times.parse_time, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_period_start_rounds_down_before_epoch(spark):
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59)
    starts = evaluate(
        spark,
        lambda time: times.period_start(time, times.HOUR),
        [pre_epoch_time],
        "timestamp",
    )
    assert list(starts.values()) == [datetime(1969, 12, 31, 23)]


def test_day_key_takes_character_prefix_without_parsing(spark):
    expected = {
        "2024-12-31T23:30:00-02:00": "2024-12-31",
        "heure indéfinie": "heure indé",
        "": "",
    }
    assert evaluate(spark, times.day_key, expected) == expected


def test_append_header_preserves_order_and_skips_null_or_empty_values(spark):
    headers_col = F.lit(None).cast(headers.HEADERS_TYPE)
    for name, value in [("a", "é"), ("b", ""), ("b", None), ("a", "2"), ("b", "3")]:
        headers_col = headers.append_header(
            headers_col, name, F.lit(value).cast("string")
        )
    row = (
        spark.range(1)
        .select(headers_col.alias("headers"), headers.empty_headers().alias("none"))
        .first()
    )
    assert decode_headers(row) == [("a", "é"), ("a", "2"), ("b", "3")]
    assert row.none == []


@pytest.mark.parametrize(
    ("entries", "found", "mapped"),
    [
        ([("k", "1"), ("K", "2"), ("k", "3")], "3", {"k": "3", "K": "2"}),
        ([("k", "1"), ("k", None)], None, {"k": None}),
        ([("K", "1")], None, {"K": "1"}),
        ([], None, {}),
        (None, None, None),
    ],
)
def test_header_lookup_returns_last_case_sensitive_match(spark, entries, found, mapped):
    headers_col = F.col("headers")
    df = create_messages_df(spark, [message(0, None, entries)])
    lookups = (
        headers.get_header_text(headers_col, "k"),
        headers.headers_to_map(headers_col),
        headers.header_count(headers_col),
    )
    row = df.select(*lookups).first()
    assert tuple(row) == (found, mapped, len(entries or []))


def test_schema_id_is_unsigned_and_requires_valid_frame_header(spark):
    invalid_frames = dict.fromkeys([b"\0\0\0\1", b"\1\0\0\0\1", None])
    expected = {
        b"\0\0\0\1\2": 258,
        b"\0\xff\xff\xff\xffbody": 2**32 - 1,
    } | invalid_frames
    assert evaluate(spark, frames.frame_schema_id, expected, "binary") == expected


def test_unsigned_to_bytes_returns_fixed_width_bytes(spark):
    expected = {0: b"\0\0", 258: b"\1\2", 65535: b"\xff\xff"}
    assert (
        evaluate(
            spark, lambda number: frames.unsigned_to_bytes(number, 2), expected, "long"
        )
        == expected
    )


@pytest.mark.parametrize("number", [-1, 65536])
def test_unsigned_to_bytes_rejects_out_of_range_values(spark, number):
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate(
            spark, lambda value: frames.unsigned_to_bytes(value, 2), [number], "long"
        )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.page_address, {"/a#b?c": "/a", "/a?b#c": "/a", "/A/": "/A/", "?": ""}),
        (
            text.url_host,
            {
                "https://Find.example:80/x": "find.example",
                "a://b?c://d": "b",
                "://": None,
                "direct": None,
            },
        ),
        (text.client_name, {" Lark View /1/2": "lark view", "\tÉ": "\té", "": ""}),
        (
            text.search_term,
            {" Oak\t\r\n Stool\n": "oak stool", "a\u00a0b": "a\u00a0b", " \t": None},
        ),
        (text.mask_quoted, {"'a' or '\n' isn't": "? or ? isn't", "''": "?"}),
    ],
)
def test_text_normalization(spark, function, expected):
    assert evaluate(spark, function, expected) == expected
