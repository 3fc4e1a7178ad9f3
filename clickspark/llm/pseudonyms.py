"""Format-preserving PII pseudonymization using native DataFrame functions.

Each value is parsed into a mixed-radix array of symbols. A keyed Feistel network permutes the array
(Bellare et al., 2009), and the result is rendered in the original format with any check digits recomputed.
Pseudonyms are therefore valid and the same length as the original. The mapping is one-to-one and deterministic
across documents and runs, and needs no lookup table or shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    let,
    with_struct_fields,
)

_FEISTEL_ROUNDS = 10

# There are 17 * 4297 days from 1900-01-01 to 2099-12-31, so two symbols cover the range exactly.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# Don't match inside a longer word or dotted number, but allow a time component after a date.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Each callable takes the matched text; `write` also takes the new symbols."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[str] | None = None,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Replace PII in the text with pseudonyms and add `pii_kinds`, listing the kind of each replaced value.

    | Kind    | Validation                                   | Preserved                          |
    | `card`  | 13 to 19 digits that pass the Luhn check     | first digit                        |
    | `iban`  | passes the mod-97 check                      | letters                            |
    | `ssn`   | area, group and serial in issuable ranges    |                                    |
    | `phone` | 8 to 15 digits in a phone number format      | prefix before the last 10 digits   |
    | `ipv4`  | all four octets are at most 255              | digit count of each octet          |
    | `date`  | valid calendar date from 1900 to 2099        |                                    |
    | `email` | has a local part and a dotted domain         | domain and character classes       |

    A value gets the same pseudonym regardless of formatting. Slash-separated dates are parsed month-first where
    possible. Values that fail validation are left unchanged. Anyone with `key` can reverse the pseudonyms, and
    the query plan contains a digest that is equivalent to it, so treat plans and event logs as secrets too.

    Null text stays null, with empty `pii_kinds`. Rows are processed independently, so ids and duplicates do not
    affect the result. See `documents` for how other columns are handled.
    """
    formats = [
        layout for layout in PII_FORMATS if kinds is None or layout.kind in kinds
    ]
    if not key or not formats or set(kinds or ()) - {layout.kind for layout in formats}:
        raise ValueError(
            "pseudonyms need a key and at least one kind, and every kind must be known"
        )
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = (
        _LEFT_BOUNDARY
        + "(?:"
        + "|".join(layout.pattern for layout in formats)
        + ")"
        + _RIGHT_BOUNDARY
    )
    text = F.col(fields.text).cast("string")

    def build_result(new_text: Column, pii_kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), pii_kinds.alias("pii_kinds"))

    def apply_replacements(replacements: Column) -> Column:
        return build_result(
            _replace_matches(text, pattern, replacements["text"]),
            F.filter(replacements["kind"], F.isnotnull),
        )

    pseudonymized = let(
        F.transform(
            _find_all(text, pattern),
            lambda value: _pseudonymize_value(value, formats, secret),
        ),
        apply_replacements,
    )
    # Most texts contain no digit or "@" and can skip the expensive regex.
    result = F.when(text.rlike("[0-9@]"), pseudonymized).otherwise(
        build_result(text, F.array().cast("array<string>"))
    )
    return with_struct_fields(docs, result, {"text": fields.text})


def feistel_permute(symbols: Column, radices: Column, secret: Column) -> Column:
    """Apply a permutation, keyed by `secret`, over the space of symbol arrays with the given `radices`.

    The Feistel halves are the even and odd indices. Each round adds a keyed SHA-256 of one half to the other.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        other_half = F.filter(
            state, lambda _, index: (index + round_number) % 2 == 1
        ).cast("array<string>")

        def shift_symbol(symbol: Column, index: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(
                    ":", secret, F.size(state), round_number, index, other_half
                ),
                256,
            )
            shifted = (
                symbol + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            ) % F.get(radices, index)
            return F.when(
                (index + round_number) % 2 == 0, shifted.cast("int")
            ).otherwise(symbol)

        return F.transform(state, shift_symbol)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)),
        symbols.cast("array<int>"),
        apply_round,
    )


def _pseudonymize_value(
    value: Column, formats: Sequence[PiiFormat], secret: str
) -> Column:
    """Return a struct of the replacement `text` and its `kind`. Invalid values are unchanged, with a null `kind`."""

    def parse_value(format_index: int, layout: PiiFormat) -> Column:
        struct_fields = {
            "format": F.lit(format_index),
            "kind": F.lit(layout.kind),
            "symbols": layout.symbols(value).cast("array<int>"),
            "radices": layout.radices(value).cast("array<int>"),
        }
        parsed = F.struct(
            *(column.alias(name) for name, column in struct_fields.items())
        )
        return F.when(
            value.rlike(f"^(?:{layout.pattern})$"),
            F.when(layout.is_valid(value), parsed),
        )

    def build_replacement(parsed: Column) -> Column:
        def render(symbols: Column) -> Column:
            texts = [
                F.when(parsed["format"] == i, layout.write(value, symbols))
                for i, layout in enumerate(formats)
            ]
            return F.coalesce(*texts)

        permuted = feistel_permute(
            parsed["symbols"],
            parsed["radices"],
            F.concat(F.lit(secret), parsed["kind"]),
        )
        text = F.when(parsed.isNull(), value).otherwise(let(permuted, render))
        return F.struct(text.alias("text"), parsed["kind"].alias("kind"))

    return let(
        F.coalesce(*(parse_value(i, layout) for i, layout in enumerate(formats))),
        build_replacement,
    )


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")


def _extract_digits(text: Column) -> Column:
    return _find_all(text, r"\d").cast("array<int>")


def _extract_numbers(text: Column) -> Column:
    return _find_all(text, r"\d+").cast("array<int>")


def _decimal_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    prefix_length: Callable[[Column], Column],
    suffix_length: int = 0,
    set_check_digits: Callable[[Column], Column] = lambda text: text,
) -> PiiFormat:
    """Build a format that permutes all digits except the first `prefix_length` and last `suffix_length`.

    `set_check_digits` recomputes any check digits after the permutation.
    """

    def count_permuted_digits(text: Column) -> Column:
        return F.size(_extract_digits(text)) - prefix_length(text) - suffix_length

    def render(text: Column, symbols: Column) -> Column:
        digits = F.concat(
            F.slice(_extract_digits(text), 1, prefix_length(text)),
            symbols,
            F.array_repeat(F.lit(0), suffix_length),
        )
        return let(_replace_matches(text, r"\d", digits), set_check_digits)

    def extract_symbols(text: Column) -> Column:
        return F.slice(
            _extract_digits(text), prefix_length(text) + 1, count_permuted_digits(text)
        )

    return PiiFormat(
        kind,
        pattern,
        is_valid,
        extract_symbols,
        lambda text: F.array_repeat(F.lit(10), count_permuted_digits(text)),
        render,
    )


def _card_format() -> PiiFormat:
    def compute_luhn_checksum(text: Column) -> Column:
        def apply_weight(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return (
            F.aggregate(
                F.transform(F.reverse(_extract_digits(text)), apply_weight),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            % 10
        )

    def set_check_digit(text: Column) -> Column:
        return F.overlay(
            text,
            ((10 - compute_luhn_checksum(text)) % 10).cast("string"),
            F.length(text),
        )

    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    return _decimal_format(
        "card",
        pattern,
        lambda text: compute_luhn_checksum(text) == 0,
        lambda _: F.lit(1),
        1,
        set_check_digit,
    )


def _iban_format() -> PiiFormat:
    def compute_mod97(text: Column) -> Column:
        def update_remainder(remainder: Column, number: Column) -> Column:
            return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

        rotated = _find_all(
            F.concat(F.substr(text, F.lit(5)), F.substring(text, 1, 4)), r"\w"
        )
        return F.aggregate(
            F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            update_remainder,
        )

    def set_check_digits(text: Column) -> Column:
        return F.overlay(
            text,
            F.format_string(
                "%02d", 98 - compute_mod97(F.overlay(text, F.lit("00"), 3))
            ),
            3,
        )

    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: [A-Z\d]{1,3})?)"
    return _decimal_format(
        "iban",
        pattern,
        lambda text: compute_mod97(text) == 1,
        lambda _: F.lit(2),
        0,
        set_check_digits,
    )


def _phone_format() -> PiiFormat:
    north_american = (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ -]?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    )
    international = (
        r"\+[1-9](?:\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){4,10}|(?:[ -]?\d){7,14})"
    )

    def get_prefix_length(text: Column) -> Column:
        return F.greatest(
            F.size(_extract_digits(text)) - 10, text.startswith("+").cast("int")
        )

    def is_valid(text: Column) -> Column:
        return F.size(_extract_digits(text)).between(8, 15)

    return _decimal_format(
        "phone", f"{north_american}|{international}", is_valid, get_prefix_length
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format. Areas range from 001 to 899 excluding 666; groups start at 01 and serials at 0001."""

    def extract_symbols(text: Column) -> Column:
        area, group, serial = (_extract_numbers(text)[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def render(_: Column, symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    def is_valid(text: Column) -> Column:
        return ~text.rlike("^(?:000|666|9)|-00-|0000$")

    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        is_valid,
        extract_symbols,
        lambda _: F.lit([898, 99, 9999]),
        render,
    )


def _ipv4_format() -> PiiFormat:
    def get_range_start(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def extract_symbols(text: Column) -> Column:
        return F.transform(
            _extract_numbers(text), lambda octet: octet - get_range_start(octet)
        )

    def get_radices(text: Column) -> Column:
        return F.transform(
            _extract_numbers(text),
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def render(text: Column, symbols: Column) -> Column:
        def render_octet(original: Column, symbol: Column) -> Column:
            return F.lpad(
                (symbol + get_range_start(original.cast("int"))).cast("string"),
                F.length(original),
                F.lit("0"),
            )

        return F.array_join(
            F.zip_with(F.split(text, r"\."), symbols, render_octet), "."
        )

    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"
    return PiiFormat(
        "ipv4",
        pattern,
        lambda text: F.array_max(_extract_numbers(text)) <= 255,
        extract_symbols,
        get_radices,
        render,
    )


def _date_format(layout: str) -> PiiFormat:
    num_blocks, days_per_block = _DAY_RADICES

    def get_day_offset(text: Column) -> Column:
        parts = [
            F.substring(text, layout.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        return F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(_MIN_DATE))

    def extract_symbols(text: Column) -> Column:
        return F.array(
            F.floor(get_day_offset(text) / days_per_block),
            get_day_offset(text) % days_per_block,
        )

    def render(_: Column, symbols: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_MIN_DATE), symbols[0] * days_per_block + symbols[1]),
            layout,
        )

    def is_valid(text: Column) -> Column:
        return get_day_offset(text).between(0, num_blocks * days_per_block - 1)

    pattern = "".join(r"\d" if char.isalpha() else f"[{char}]" for char in layout)
    return PiiFormat(
        "date",
        pattern,
        is_valid,
        extract_symbols,
        lambda _: F.lit(_DAY_RADICES),
        render,
    )


def _email_format() -> PiiFormat:
    alphanumeric = "[0-9A-Za-z]"

    def get_local_part(text: Column) -> Column:
        return F.substring_index(text, "@", 1)

    def get_range_start(char: Column) -> Column:
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    def extract_symbols(text: Column) -> Column:
        return F.transform(
            _find_all(get_local_part(text), alphanumeric),
            lambda char: F.ascii(char) - get_range_start(char),
        )

    def get_radices(text: Column) -> Column:
        return F.transform(
            _find_all(get_local_part(text), alphanumeric),
            lambda char: F.when(char <= "9", 10).otherwise(26),
        )

    def render(text: Column, symbols: Column) -> Column:
        new_chars = F.zip_with(
            _find_all(get_local_part(text), alphanumeric),
            symbols,
            lambda char, symbol: F.char(get_range_start(char) + symbol),
        )
        return F.overlay(
            text, _replace_matches(get_local_part(text), alphanumeric, new_chars), 1
        )

    pattern = (
        rf"{alphanumeric}[\w.%+-]{{0,63}}+@[\w-]{{1,63}}(?:\.[\w-]{{1,63}}){{1,8}}"
    )
    return PiiFormat(
        "email", pattern, lambda _: F.lit(True), extract_symbols, get_radices, render
    )


_DATE_LAYOUTS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]

PII_FORMATS = [
    _email_format(),
    _iban_format(),
    _card_format(),
    _phone_format(),
    _ssn_format(),
    _ipv4_format(),
    *map(_date_format, _DATE_LAYOUTS),
]
