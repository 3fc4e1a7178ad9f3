"""DuckDB SQL fragments used to build the reference queries that define expected results.

They share no code with the Spark implementation, so tests can compare the two independently. The
statements read a capture's tables by name and return naive UTC timestamps.
"""

from __future__ import annotations

# Leaf field types of each record schema, in schema order. A question mark denotes a nullable field.
RAW_FIELD_TYPES = {
    "id": "long",
    "type": "string",
    "user_agent": "string",
    "ip": "string",
    "customer_id": "long?",
    "timestamp": "string",
    "page": "string?",
    "query": "string?",
    "product": "long?",
    "referrer": "string?",
    "position": "long?",
}
ENRICHED_FIELD_TYPES = RAW_FIELD_TYPES | {
    "correlation_id": "string",
    "record_time": "string",
    "schema_id": "long",
}
NEXT_RAW_FIELD_TYPES = RAW_FIELD_TYPES | {"channel": "string", "quantity": "long?"}

FIELDS = ", ".join(f'"{name}"' for name in RAW_FIELD_TYPES)

_TOP_LEVEL_FIELDS = ("id", "type")


def utc(column: str) -> str:
    """Convert a stored timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def parsed_time(expr: str) -> str:
    """Parse a timestamp string to UTC, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
    local_ts = f"try_cast(regexp_extract({expr}, '^.{{10}}(.{{9}}([.][0-9]{{1,6}})?)?') AS TIMESTAMP)"
    minutes = f"try_cast({expr}[-6:-4] AS INT) * 60 + try_cast({expr}[-6] || {expr}[-2:] AS INT)"
    offset = f"if(regexp_matches({expr}, '[+-]..:..$'), {minutes}, 0)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001', {local_ts} - to_minutes({offset}), NULL)"


def hour_folder(timestamp: str) -> str:
    """Format a timestamp as its hourly partition path in the lake."""
    return f"strftime({timestamp}, 'year=%Y/month=%m/day=%d/hour=%H')"


def lower(expr: str) -> str:
    """Lowercase a string, including the Unicode rules for dotted I and final sigma that DuckDB omits."""
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def header(key: str) -> str:
    """Decode the value of the last header with the given key."""
    return f"decode(list_filter(headers, lambda entry: entry.key = '{key}')[-1].value)"


def strict_json(expr: str) -> str:
    """Parse strict JSON, yielding null if it is invalid. DuckDB's own parser accepts trailing commas and NaN."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[\]}}]|(?i:nan|inf)')"
    return f"try_cast(if({is_nonstandard}, NULL, {expr}) AS JSON)"


def member(value: str, key: str) -> str:
    """Extract a key's value from a JSON object, using the last occurrence of a duplicate key."""
    return f"list_reverse(json_extract({value}, '$.*'))[list_position(list_reverse(json_keys({value})), '{key}')]"


def json_as(value: str, field_type: str) -> str:
    """Cast a JSON value to a long or a string, yielding null on a type mismatch."""
    if field_type.startswith("long"):
        return f"if(json_type({value}) LIKE '%BIGINT', try_cast({value} ->> '$' AS BIGINT), NULL)"
    return f"if(json_type({value}) = 'VARCHAR', {value} ->> '$', NULL)"


def members(source: str) -> str:
    """Add JSON columns to `source` for `event` and each event field, extracted from its `element` column."""
    parents = {
        name: "element" if name in _TOP_LEVEL_FIELDS else "event_json"
        for name in RAW_FIELD_TYPES
    }
    columns = (
        f"{member(parent, name)} AS {name}_json" for name, parent in parents.items()
    )
    return f"(SELECT *, {', '.join(columns)} FROM (SELECT *, {member('element', 'event')} AS event_json FROM {source}))"


def validated(source: str) -> str:
    """Add typed fields, all validation errors (`faults`) and the first `error` to the output of `members`."""

    def build_check(name: str, parent: str, path: str) -> str:
        field_type = RAW_FIELD_TYPES[name]
        mismatch_case = (
            f"WHEN \"{name}\" IS NULL THEN '{path}: expected {field_type.rstrip('?')}'"
        )
        missing_case = f"WHEN {name}_json IS NULL THEN '{path}: missing'"
        if field_type.endswith("?"):
            missing_case = (
                f"WHEN coalesce(json_type({name}_json), 'NULL') = 'NULL' THEN NULL"
            )
        return f"CASE WHEN json_type({parent}) IS DISTINCT FROM 'OBJECT' THEN NULL {missing_case} {mismatch_case} END"

    checks = [
        "if(json_type(element) <> 'OBJECT', '$: expected record', NULL)",
        *(build_check(name, "element", name) for name in _TOP_LEVEL_FIELDS),
        """CASE WHEN json_type(element) = 'OBJECT' AND event_json IS NULL THEN 'event: missing'
                WHEN json_type(event_json) <> 'OBJECT' THEN 'event: expected record' END""",
        *(
            build_check(name, "event_json", f"event.{name}")
            for name in RAW_FIELD_TYPES
            if name not in _TOP_LEVEL_FIELDS
        ),
    ]
    casts = (
        f'{json_as(f"{name}_json", field_type)} AS "{name}"'
        for name, field_type in RAW_FIELD_TYPES.items()
    )
    return f"""(
        SELECT *, faults[1] AS error
        FROM (SELECT *, list_filter([{", ".join(checks)}], lambda fault: fault IS NOT NULL) AS faults
              FROM (SELECT *, {", ".join(casts)} FROM {source})))"""


def framed_hex(schema_id: int, schema: dict[str, str]) -> str:
    """Encode the schema's columns as a framed Avro message in hexadecimal."""

    def varint(number: str) -> str:
        zigzag = f"if({number} < 0, -2 * {number}::HUGEINT - 1, 2 * {number}::HUGEINT)"
        shifted = f"[{zigzag} >> (7 * place) FOR place IN range(10) IF place = 0 OR {zigzag} >> (7 * place) > 0]"
        return f"array_to_string([printf('%02X', least(rest, rest % 128 + 128)::INT) FOR rest IN {shifted}], '')"

    parts = [f"'{schema_id:010X}'"]
    for name, field_type in schema.items():
        column = f'"{name}"'
        value = (
            varint(column)
            if field_type.startswith("long")
            else f"{varint(f'strlen({column})')} || hex({column})"
        )
        non_null_hex, null_hex = (
            (f"'02' || {value}", "'00'")
            if field_type.endswith("?")
            else (value, "NULL")
        )
        parts.append(f"if({column} IS NULL, {null_hex}, {non_null_hex})")
    return " || ".join(parts)


def decoded(table: str, schemas: dict[int, dict[str, str]]) -> str:
    """Decode a message table one varint at a time, adding `frame_id`, `error` and the latest schema's fields."""

    def tokenize(schema: dict[str, str]) -> list[str]:
        return [
            token
            for spec in schema.values()
            for token in ["union"] * spec.endswith("?") + [spec.rstrip("?")]
        ]

    token_cases = " ".join(
        f"WHEN {schema_id} THEN {tokenize(schema)}"
        for schema_id, schema in schemas.items()
    )
    columns = (
        f"found[{index}]::{'BIGINT' if field_type.startswith('long') else 'VARCHAR'} AS \"{name}\""
        for index, (name, field_type) in enumerate(
            schemas[max(schemas)].items(), start=1
        )
    )
    return f"""(
        WITH RECURSIVE framed AS (
            SELECT *, {FRAME_ID} AS frame_id, CASE frame_id {token_cases} END AS tokens FROM {table}),
        walk AS (
            SELECT msg_partition, msg_offset, tokens AS todo, hex(msg_value)[11:] AS rest, []::VARCHAR[] AS found
            FROM framed WHERE tokens IS NOT NULL
            UNION ALL
            SELECT msg_partition, msg_offset,
                   if(todo[1] = 'union' AND n = 0, todo[3:], todo[2:]),
                   rest[len(varint) + len(content) + 1:],
                   found || CASE todo[1] WHEN 'long' THEN [n::VARCHAR] WHEN 'string' THEN [text]
                                         ELSE if(n = 0, [NULL], []) END
            FROM (SELECT *, if(todo[1] = 'string' AND n BETWEEN 0 AND len(rest),
                               substr(rest, len(varint) + 1, 2 * n::BIGINT), '') AS content,
                         try(decode(unhex(content))) AS text
                  FROM (SELECT *, if(bits % 2 = 0, bits // 2, -(bits // 2) - 1) AS n
                        FROM (SELECT *, list_sum([(('0x' || varint[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i)
                                                  FOR i IN range(len(varint) // 2)]) AS bits
                              FROM (SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS varint
                                    FROM walk WHERE len(todo) > 0))))
            WHERE bits >> 64 = 0 AND CASE todo[1] WHEN 'union' THEN n IN (0, 1)
                WHEN 'string' THEN len(content) = 2 * n AND text IS NOT NULL ELSE true END)
        SELECT framed.*, {", ".join(columns)},
               CASE WHEN msg_value IS NULL THEN 'null_value' WHEN octet_length(msg_value) < 5 THEN 'short_frame'
                    WHEN frame_id IS NULL THEN 'bad_magic' WHEN tokens IS NULL THEN 'unknown_schema'
                    WHEN found IS NULL THEN 'bad_body' END AS error
        FROM framed LEFT JOIN (FROM walk WHERE len(todo) = 0) USING (msg_partition, msg_offset))"""


FRAME_ID = "if(hex(msg_value) LIKE '00________%', ('0x' || hex(msg_value)[3:10])::BIGINT, NULL)"
CORRELATION_ID = header("X-Correlation-ID")
ERROR_MESSAGE = header("X-Error-Message")
RECORD_TS = utc("record_ts")
RECEIVED_AT = utc("received_at")
EVENT_TIME = parsed_time('"timestamp"')
RECORD_TIME_TEXT = (
    f"regexp_replace(strftime({RECORD_TS}, '%Y-%m-%d %H:%M:%S.%f'), '[.]?0*$', '')"
)

RAW = f"""(
    SELECT * REPLACE (if(error IS NULL, coalesce(channel, 'web'), NULL) AS channel),
           {CORRELATION_ID} AS correlation_id, {RECORD_TIME_TEXT} AS record_time, frame_id AS schema_id,
           coalesce(error, if({CORRELATION_ID} IS NULL, 'missing_correlation_id', NULL)) AS failure
    FROM {decoded("raw_messages", {1: RAW_FIELD_TYPES, 3: NEXT_RAW_FIELD_TYPES})})"""

ENRICHED = f"""(
    SELECT *, {EVENT_TIME} AS event_time, {parsed_time("record_time")} AS arrival_time, "timestamp"[:10] AS day_key
    FROM {decoded("enriched_messages", {2: ENRICHED_FIELD_TYPES})} WHERE error IS NULL)"""

EVENTS = f"""(
    SELECT *, event_time::DATE AS event_date, arrival_time::DATE AS arrival_date
    FROM (SELECT *, {EVENT_TIME} AS event_time, {parsed_time("record_time")} AS arrival_time,
                 "timestamp"[:10] AS day_key, if(type = 'page_view', regexp_extract(page, '^[^?#]*'), NULL) AS address
          FROM (SELECT id, type, event.*, metadata.correlation_id, metadata.timestamp AS record_time, metadata.schema_id
                FROM latest_events)))"""

CUSTOMER_EVENTS = (
    f"(FROM {EVENTS} WHERE customer_id IS NOT NULL AND event_time IS NOT NULL)"
)
CUSTOMER_ARRIVALS = (
    f"(FROM {EVENTS} WHERE customer_id IS NOT NULL AND arrival_time IS NOT NULL)"
)
DISTINCT_CUSTOMER_EVENTS = (
    f"(SELECT DISTINCT {FIELDS}, event_time, address FROM {CUSTOMER_EVENTS})"
)

BATCHES = f"""(
    SELECT request_id, received_at, if(json_type(parsed) = 'ARRAY', json_extract(parsed, '$[*]'), NULL) AS elements
    FROM (SELECT request_id, {RECEIVED_AT} AS received_at, {strict_json("body")} AS parsed FROM collect_requests))"""

ELEMENTS = validated(members(f"""(
    SELECT request_id, received_at, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos
    FROM {BATCHES})"""))

DEAD_LETTERS = members(
    f"(SELECT *, {strict_json('decode(msg_value)')} AS element FROM invalid_messages)"
)

UPDATES = f"""(
    SELECT *, day_key IS NOT NULL AND unique_users IS NOT NULL AS usable
    FROM (SELECT *, {json_as(member("element", "TIMESTAMP"), "string")} AS day_key,
                 {json_as(member("element", "UNIQUE_USERS"), "long")} AS unique_users
          FROM (SELECT *, {strict_json("decode(msg_value)")} AS element FROM unique_user_messages)))"""
