"""String-level processing of JSON that Spark's parser would otherwise alter or reject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All well within the parser's limits: 1,000 levels, 1,000 digits, 50,000-character keys, 20,000,000-character strings.
_LEVELS_PER_PARSE = 500
_MAX_NUMBER_DIGITS = 300
_MAX_KEY_LENGTH = 20_000
_MAX_STRING_LENGTH = 10_000_000

_FAST_PATH_DEPTH = 6

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Matches everything up to and including the next unpaired surrogate escape.
_LONE_SURROGATE_PATTERN = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)\\u\p{XDigit}{4}"


def replace_lone_surrogates(text: Column) -> Column:
    """Replace each unpaired surrogate escape in JSON text with '?'.

    Spark makes the same substitution, but late enough that it can create duplicate keys in an object
    and fail the task. A single such request would block a stream permanently.
    """
    may_have_surrogates = text.contains("\\ud") | text.contains("\\uD")
    return F.when(
        may_have_surrogates, F.regexp_replace(text, _LONE_SURROGATE_PATTERN, "$1?")
    ).otherwise(text)


def split_json_array(array_text: Column, size: Column) -> Column:
    """Split a well-formed JSON array of `size` elements into each element's original text, without parsing.

    The fast path extracts the elements with one regex. Unusually deep nesting falls back to counting brackets.
    """
    element_pattern = rf'\G\s*+[\[,]\s*+([^"\[\]{{}},\s]++|{_STRING_PATTERN}|{_container_pattern(_FAST_PATH_DEPTH)})'

    def mark_delimiters(state: Column, token: Column) -> Column:
        depth = state["depth"] + _depth_change(token)
        is_delimiter = (
            (state["depth"] == 0) | (depth == 0) | (depth == 1) & (token == ",")
        )
        return _scan_state(
            depth, F.concat(state["text"], F.when(is_delimiter, "\0").otherwise(token))
        )

    delimited_text = F.aggregate(
        _tokenize(array_text), _scan_state(F.lit(0), F.lit("")), mark_delimiters
    )["text"]
    fallback = F.regexp_extract_all(
        delimited_text, F.lit(r"[^\x00\s](?:[^\x00]*[^\x00\s])?"), 0
    )
    fast_path = F.array(F.regexp_extract_all(array_text, F.lit(element_pattern), 1))
    elements = F.transform(
        fast_path,
        lambda matches: F.when(F.size(matches) == size, matches).otherwise(fallback),
    )[0]
    return F.when(size > 0, elements)


def shrink_to_parser_limits(text: Column) -> Column:
    """Shrink JSON text to the parser's limits without changing whether it is well formed or which schemas it matches.

    Very long numbers and keys are truncated, and deeply nested containers are validated separately and collapsed.
    Schema validation is unaffected, except that a string of over ten million characters is no longer a string.
    """
    regex = rf'\G((?:[^"\d]++|{_STRING_PATTERN}|\d{{1,{_MAX_NUMBER_DIGITS}}}+(?!\d))*+\d{{{_MAX_NUMBER_DIGITS}}})\d++'
    text = F.regexp_replace(text, regex, "$1")
    key_prefix = f'"{_CHARACTER_PATTERN}{{0,{_MAX_KEY_LENGTH}}}+'
    text = F.regexp_replace(
        text,
        rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|{key_prefix}")*+{key_prefix}){_CHARACTER_PATTERN}++"',
        '$1"',
    )
    text = F.regexp_replace(
        text,
        rf'\G((?:[^"]++|"{_CHARACTER_PATTERN}{{0,{_MAX_STRING_LENGTH}}}+")*+)"{_CHARACTER_PATTERN}++"',
        "$1[]",
    )
    bracket_count = F.regexp_count(text, F.lit(r"[\[{]"))
    return F.when(
        (bracket_count >= _LEVELS_PER_PARSE) & text.rlike(r"[\]}]\s*+\z"),
        _collapse_deep_nesting(text),
    ).otherwise(text)


def _collapse_deep_nesting(text: Column) -> Column:
    """Parse containers at every 500th level separately, replacing each with `[]` if valid or an invalid token if not."""

    def process_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + _depth_change(token)
        stack = state["text"]

        def pop_and_append(pop_count: int, suffix: Column) -> Column:
            return F.concat(
                F.array(F.concat(stack[pop_count], suffix)),
                F.slice(stack, pop_count + 2, F.size(stack)),
            )

        should_push = (depth > state["depth"]) & (depth % _LEVELS_PER_PARSE == 0)
        should_pop = (
            (depth < state["depth"])
            & (state["depth"] % _LEVELS_PER_PARSE == 0)
            & (F.size(stack) > 1)
        )
        placeholder = F.when(
            F.try_parse_json(F.concat(stack[0], token)).isNotNull(), "[]"
        ).otherwise("!")
        new_stack = F.when(should_push, F.concat(F.array(token), stack)).when(
            should_pop, pop_and_append(1, placeholder)
        )
        return _scan_state(depth, new_stack.otherwise(pop_and_append(0, token)))

    return F.array_join(
        F.aggregate(_tokenize(text), _scan_state(F.lit(0), F.lit([""])), process_token)[
            "text"
        ],
        "!",
    )


def _container_pattern(max_depth: int) -> str:
    """Build a regex matching an array or object nested at most `max_depth` levels deep."""
    nested_pattern = f"|{_container_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}{nested_pattern})*+[\]}}]'


def _tokenize(text: Column) -> Column:
    """Tokenize JSON text. Each bracket and comma is a token, except inside strings and shallow nested containers."""
    pattern = rf'(?s)(?!\A){_container_pattern(_FAST_PATH_DEPTH)}|(?:[^"\[\]{{}},]++|{_STRING_PATTERN})++|".*+|.'
    return F.regexp_extract_all(F.ltrim(text, F.lit(" \t\r\n")), F.lit(pattern), 0)


def _depth_change(token: Column) -> Column:
    return F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def _scan_state(depth: Column, text: Column) -> Column:
    return F.struct(depth.alias("depth"), text.alias("text"))
