"""Test that pseudonyms are valid, consistent and distinct. All personal data and keys here are synthetic."""

import hashlib
import re
import string
from datetime import date
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from clickspark.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
)
from tests.support import create_df, get_physical_plan, rows

KEY = "made-up key"


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(text):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def pseudonymize_texts(spark, texts, key=KEY, **options):
    result = pseudonymize(documents(spark, texts), key, **options)
    return [row[1:] for row in rows(result, "doc_id", "text", "pii_kinds")]


def test_feistel_network_is_a_permutation_invertible_with_the_key(spark):
    radices = [3, 10, 7]
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    symbols_df = create_df(
        spark, "symbols array<int>", [(symbols,) for symbols in domain]
    )
    pairs = symbols_df.select(
        "symbols", feistel_permute(F.col("symbols"), F.lit(radices), F.lit("secret"))
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert sum(original == permuted for original, permuted in pairs) < 10
    for original, state in pairs:
        for round_no in range(10, 0, -1):
            for position in range(round_no % 2, 3, 2):
                message = ":".join(
                    map(
                        str,
                        [
                            "secret",
                            3,
                            round_no,
                            position,
                            *state[1 - round_no % 2 :: 2],
                        ],
                    )
                )
                shift = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
                state[position] = (state[position] - shift) % radices[position]
        assert state == original


def test_preserves_format_and_validity_for_each_pii_kind(spark):
    cases_by_kind = {
        "card": (
            [
                "4111111111111111",
                "4111 1111 1111 1111",
                "3782-822463-10005",
                "4222222222222",
            ],
            passes_luhn,
        ),
        "iban": (
            ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
            passes_mod_97,
        ),
        "ssn": (
            ["001-01-0001", "665-45-6789", "899-99-9999"],
            re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match,
        ),
        "phone": (
            [
                "+1 (212) 555-0123",
                "212-555-0123",
                "+44 20 7946 0958",
                "+4930123456",
                "+49 (30) 123456",
            ],
            bool,
        ),
        "ipv4": (["192.0.2.17", "255.255.255.255", "10.0.0.1"], IPv4Address),
        "date": (
            ["1900-01-01", "2024-02-29", "2099-12-31"],
            lambda pseudonym: 1900 <= date.fromisoformat(pseudonym).year < 2100,
        ),
        "email": (
            ["Jo.doe+7@example.org", "x1234@example.org"],
            lambda pseudonym: pseudonym.endswith("@example.org"),
        ),
    }
    cases = [
        (kind, value, is_valid)
        for kind, (values, is_valid) in cases_by_kind.items()
        for value in values
    ]
    actual = pseudonymize_texts(spark, [f"é <{value}>. x" for _, value, _ in cases])
    format_mask = str.maketrans(
        string.digits + string.ascii_letters, "9" * 10 + "a" * 26 + "A" * 26
    )
    for (kind, value, is_valid), (text, detected_kinds) in zip(
        cases, actual, strict=True
    ):
        pseudonym = text.removeprefix("é <").removesuffix(">. x")
        assert (detected_kinds, pseudonym.translate(format_mask)) == (
            [kind],
            value.translate(format_mask),
        )
        assert pseudonym != value and is_valid(pseudonym)


def test_same_key_gives_consistent_pseudonyms_across_documents_and_formats(spark):
    original = "4111111111111111;+1 (212) 555-0123;2024-02-29;jo.doe@example.org"
    reformatted = "4111-1111-1111-1111;212.555.0123;29.02.2024;JO.DOE@example.org"
    actual = pseudonymize_texts(spark, [original, reformatted])
    (card, phone, day, email), (card_2, phone_2, day_2, email_2) = (
        text.split(";") for text, _ in actual
    )
    assert (card, extract_digits(phone), email) == (
        extract_digits(card_2),
        "1" + extract_digits(phone_2),
        email_2.lower(),
    )
    assert day.split("-") == day_2.split(".")[::-1]
    ((rekeyed, _),) = pseudonymize_texts(spark, [original], "another made-up key")
    assert not {card, phone, day, email} & set(rekeyed.split(";"))


def test_distinct_values_get_distinct_pseudonyms(spark):
    addresses = [f"{a}.{b}.{c}.1" for a, b, c in product(range(10), repeat=3)]
    ((text, kinds),) = pseudonymize_texts(spark, [" ".join(addresses)])
    assert len(set(text.split())) == len(kinds) == 1000


def test_detects_adjacent_pii_values_and_filters_by_kind(spark):
    text = "+1 (212) 555-0123 4111111111111111 192.0.2.17 a.1@example.org 2024-02-29T10:00:00 02/29/2024 29/02/2024."
    assert pseudonymize_texts(spark, [text])[0][1] == [
        "phone",
        "card",
        "ipv4",
        "email",
        "date",
        "date",
        "date",
    ]
    assert pseudonymize_texts(spark, [text], kinds=["ipv4"])[0][1] == ["ipv4"]
    with pytest.raises(ValueError, match="every kind must be known"):
        pseudonymize_texts(spark, [text], kinds=["ipv4", "passport"])


def test_leaves_invalid_pii_and_edge_case_texts_unchanged(spark):
    invalid_pii = (
        "4111111111111112 DE88370400440532013000 666-12-3456 256.1.1.1 1.2.3.4.5"
    )
    invalid_pii += " 2023-02-29 1899-12-31 v2.0 @ +12"
    texts = [
        invalid_pii,
        "x4111111111111111 0.4111111111111111",
        "1" * 50_000,
        "a." * 20_000 + "@",
        *EDGE_CASE_TEXTS,
    ]
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]


def test_preserves_rows_and_columns_without_shuffle_or_python_udfs(spark):
    result = pseudonymize(documents(spark, ["192.0.2.17"] * 3, [7, 7, None]), KEY)
    actual = result.collect()
    assert len(actual) == 3 and len({row.text for row in actual}) == 1
    assert_conflicting_columns_preserved(actual)
    assert not re.search("Exchange|Python", get_physical_plan(result))
    assert pseudonymize_texts(spark, []) == []
