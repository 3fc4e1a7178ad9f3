"""Parse JSON text into validated events and dead letters. All steps are shuffle-free and support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.headers import (
    CORRELATION_ID,
    ERROR_MESSAGE,
    append_header,
    empty_headers,
)
from clickspark.functions.json_text import (
    split_json_array,
    shrink_to_parser_limits,
    replace_lone_surrogates,
)
from clickspark.functions.json_values import conform_to_schema, faults, extract_fields
from clickspark.functions.text import deterministic_uuid
from clickspark.operators.messages import framed_record, message_columns
from clickspark.operators.rows import compute_once
from clickspark.schemas import RecordSchema

# Responses returned to the collector's clients.
STATUS_OK = "OK"
STATUS_ERROR = "error"
NOT_AN_ARRAY = "Payload must be a JSON array."

# Text shorter than this cannot exceed any of the JSON parser's limits.
_MIN_OVERSIZED_LENGTH = 1000


def parse_json(
    df: DataFrame, text: Column, output_col: str, as_type: str = "variant"
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the text is exactly one JSON value of type `as_type`.

    Spark's parser stops after the first value, so it would accept '[1] junk'. To detect trailing content,
    the text is wrapped in a two-element array with its own hash as a sentinel. The sentinel is only at index 1
    if the parser consumed the whole text as a single value. If parsing fails, it is retried with any
    content that merely exceeds the parser's limits removed.
    """
    sentinel = F.xxhash64(text)

    def parse_with_sentinel(content: Column) -> Column:
        return F.try_parse_json(
            F.concat(
                F.lit("["), content, F.lit(","), sentinel.cast("string"), F.lit("]")
            )
        )

    def parse_with_fallback(content: Column) -> Column:
        may_be_oversized = F.octet_length(content) >= _MIN_OVERSIZED_LENGTH
        return F.coalesce(
            parse_with_sentinel(content),
            F.when(
                may_be_oversized, parse_with_sentinel(shrink_to_parser_limits(content))
            ),
        )

    parsed_pair = F.transform(
        F.array(replace_lone_surrogates(text)), parse_with_fallback
    )[0]
    is_fully_parsed = F.try_variant_get("sealed_pair", "$[1]", "long") == sentinel
    value = F.when(is_fully_parsed, F.try_variant_get("sealed_pair", "$[0]", as_type))
    return compute_once(
        df.withColumn("sealed_pair", parsed_pair), output_col, value
    ).drop("sealed_pair")


def split_requests(requests: DataFrame, keep_text: bool = False) -> DataFrame:
    """Explode each request body into one row per array element, with columns `pos` and `element`.

    `batch_size` is null if the body is not a JSON array. Non-array bodies and empty arrays both produce
    a single row with a null `pos`. With `keep_text`, `text` holds the element's original JSON text.
    """
    parsed = parse_json(requests, F.col("body"), "elements", "array<variant>")
    request_cols = [
        *(name for name in requests.columns if name != "body"),
        "batch_size",
    ]
    parsed = parsed.withColumn("batch_size", F.array_size("elements"))
    if not keep_text:
        return parsed.select(
            *request_cols, F.posexplode_outer("elements").alias("pos", "element")
        )

    pairs = F.arrays_zip(
        "elements", split_json_array(F.col("body"), F.col("batch_size")).alias("texts")
    )
    return parsed.select(
        *request_cols, F.posexplode_outer(pairs).alias("pos", "pair")
    ).select(
        *request_cols,
        "pos",
        F.col("pair.elements").alias("element"),
        F.col("pair.texts").alias("text"),
    )


def validate(
    df: DataFrame, schema: RecordSchema, fields_override: Column | None = None
) -> DataFrame:
    """Validate the variant column `element` against a schema.

    Adds `faults` (all validation errors), `error` (the first one) and `record` (typed, null if invalid).
    All three are null if `element` is null. For repairs, `fields_override` replaces the element's own fields.
    """
    element = F.col("element")
    fields = F.col("picked")
    df = compute_once(
        df,
        "picked",
        (
            extract_fields(element, schema.fields)
            if fields_override is None
            else fields_override
        ),
    )
    errors = faults(element, fields, schema.fields)
    validated = compute_once(
        df, "error", F.when(element.isNotNull(), F.coalesce(*errors))
    )
    return validated.withColumns(
        {
            "faults": F.when(F.col("error").isNotNull(), F.array(*errors)),
            "record": F.when(
                F.col("error").isNull(), conform_to_schema(fields, schema.fields)
            ),
        }
    ).drop("picked")


def valid_events(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the valid events from all requests as typed columns, with request metadata and `pos`."""
    validated = validate(
        split_requests(requests).filter(F.col("pos").isNotNull()), schema
    )
    return validated.filter(F.col("error").isNull()).select(
        "request_id", "pos", "received_at", "record.*"
    )


def validate_requests(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Split, validate and encode requests for `raw_messages`, `dead_letters` and `answers`.

    The correlation ID is derived from the request, so valid events and dead letters share it even after a retry.
    """
    with_ids = requests.select(
        "request_id",
        deterministic_uuid(F.col("request_id"), F.unix_micros("received_at")).alias(
            "correlation_id"
        ),
        F.col("received_at").alias("record_ts"),
        "body",
    )
    return _with_message_value(
        validate(split_requests(with_ids, keep_text=True), schema), schema
    )


def validate_lines(lines: DataFrame, schema: RecordSchema) -> DataFrame:
    """Validate and encode lines from event files. Events from the same file share a correlation ID.

    Non-JSON lines are kept in `skipped_text` and produce neither an event nor a dead letter.
    """
    with_ids = lines.select(
        "file_name",
        deterministic_uuid(F.col("file_name")).alias("correlation_id"),
        F.col("line_text").alias("text"),
    )
    parsed = parse_json(with_ids, F.col("text"), "element").withColumns(
        {
            "record_ts": F.current_timestamp(),
            "skipped_text": F.when(F.col("element").isNull(), F.col("text")),
        }
    )
    return _with_message_value(validate(parsed, schema), schema)


def raw_messages(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Build a keyless message for each valid event. `lineage_cols` identify the event's source."""
    return validated.filter(
        F.col("error").isNull() & F.col("msg_value").isNotNull()
    ).select(
        *message_columns(F.col("msg_value"), headers=_correlation_headers()),
        "record_ts",
        *lineage_cols,
    )


def dead_letters(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Build a dead letter from each rejected element's JSON text. Headers are the correlation ID, then the error."""
    headers = append_header(_correlation_headers(), ERROR_MESSAGE, F.col("error"))
    return validated.filter(F.col("error").isNotNull()).select(
        *message_columns(F.col("msg_value"), headers=headers),
        "record_ts",
        *lineage_cols,
    )


def answers(validated: DataFrame) -> DataFrame:
    """Return each request's response status. Any JSON array is OK, even if it is empty or entirely rejected."""
    is_not_array = F.col("batch_size").isNull()
    return validated.filter(is_first_request_row()).select(
        "request_id",
        "correlation_id",
        F.when(is_not_array, STATUS_ERROR).otherwise(STATUS_OK).alias("status"),
        F.when(is_not_array, NOT_AN_ARRAY).alias("message"),
    )


def is_first_request_row() -> Column:
    """Return a predicate that matches exactly one row per request in the output of `split_requests`."""
    return F.coalesce("pos", F.lit(0)) == 0


def _with_message_value(validated: DataFrame, schema: RecordSchema) -> DataFrame:
    """Build `msg_value` from the output of `validate`: the framed record, or the original `text` if invalid."""
    rejected_payload = F.when(F.col("error").isNotNull(), F.col("text").cast("binary"))
    value = F.coalesce(framed_record(schema), rejected_payload)
    return validated.withColumn("msg_value", value).drop(
        "element", "text", "faults", "record"
    )


def _correlation_headers() -> Column:
    return append_header(empty_headers(), CORRELATION_ID, F.col("correlation_id"))
