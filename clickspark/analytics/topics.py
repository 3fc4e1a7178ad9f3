"""Topic health reports: schema usage, offset gaps, request tracing and dead letters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.frames import frame_schema_id
from clickspark.functions.headers import CORRELATION_ID, ERROR_MESSAGE, get_header_text
from clickspark.functions.json_values import strict_cast
from clickspark.functions.text import mask_quoted
from clickspark.operators.messages import POSITION_COLUMNS, decode_valid_records
from clickspark.operators.repair import parse_dead_letters, field_name_variants
from clickspark.operators.rows import filter_not_null, with_share
from clickspark.operators.timeline import with_next_row
from clickspark.operators.unique_users import (
    COUNTED_FIELDS,
    changes_by_day,
    customer_days,
)
from clickspark.schemas import LONG, STRING, RecordSchema

# Process offsets in blocks of 2^16 to distribute a large topic partition across tasks.
_OFFSET_BLOCK_BITS = 16


def union_topics(**topics: DataFrame) -> DataFrame:
    """Union messages from several topics, using each keyword argument's name as `source`."""
    labelled = (
        messages.withColumn("source", F.lit(source))
        for source, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def schema_usage(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count messages and bytes per source, day and schema id, including unregistered ids."""
    usage = messages.groupBy(
        "source",
        F.to_date("record_ts").alias("record_date"),
        frame_schema_id(F.col("msg_value")).alias("schema_id"),
    ).agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias("total_bytes"),
    )
    return usage.join(schema_versions, "schema_id", "left").select(
        "source",
        "record_date",
        "schema_id",
        "subject",
        "version_no",
        "messages",
        "total_bytes",
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per source and partition, with the record timestamps before and after each gap."""
    blocks = messages.withColumn(
        "slice", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    )
    with_next = with_next_row(
        blocks, ["source", "msg_partition"], ["msg_offset", "record_ts"]
    )
    offset = F.col("msg_offset")
    next_offset = F.col("next.msg_offset")
    return with_next.filter(next_offset - 1 > offset).select(
        "source",
        "msg_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - 1 - offset).alias("missing"),
        F.col("record_ts").alias("before_ts"),
        F.col("next.record_ts").alias("after_ts"),
    )


def trace_requests(raw: DataFrame, invalid: DataFrame) -> DataFrame:
    """Reconstruct each request's outcome from the raw and invalid topics by correlation id."""
    messages = union_topics(accepted=raw, rejected=invalid)
    correlated = messages.withColumn(
        "correlation_id", get_header_text(F.col("headers"), CORRELATION_ID)
    )
    accepted, rejected = (
        F.count_if(F.col("source") == source) for source in ("accepted", "rejected")
    )
    return (
        filter_not_null(correlated, "correlation_id")
        .groupBy("correlation_id")
        .agg(
            accepted.alias("accepted"),
            rejected.alias("rejected"),
            F.when(rejected == 0, "accepted")
            .when(accepted == 0, "rejected")
            .otherwise("mixed")
            .alias("outcome"),
            F.min("record_ts").alias("first_at"),
            F.max("record_ts").alias("last_at"),
        )
    )


def rejection_reasons(invalid: DataFrame) -> DataFrame:
    """Count dead letters per day and error message, with quoted values masked."""
    headers = F.col("headers")
    reasons = invalid.groupBy(
        F.to_date("record_ts").alias("record_date"),
        mask_quoted(get_header_text(headers, ERROR_MESSAGE)).alias("reason"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct(get_header_text(headers, CORRELATION_ID)).alias("requests"),
    )
    return with_share(reasons, "messages", within=["record_date"])


def lost_users(
    raw: DataFrame, invalid: DataFrame, versions: list[RecordSchema]
) -> DataFrame:
    """Count customers in the raw topic and those found only in dead letters, per day key."""
    pruned_schema = versions[-1].only(*COUNTED_FIELDS)
    payload = F.col("sent.event")
    customer_id = F.coalesce(
        *(
            strict_cast(payload[name], LONG)
            for name in field_name_variants("customer_id")
        )
    )
    event = F.struct(
        customer_id.alias("customer_id"),
        strict_cast(payload["timestamp"], STRING).alias("timestamp"),
    )
    rejected = customer_days(
        parse_dead_letters(invalid, pruned_schema).select(event.alias("event"))
    )
    activity = union_topics(
        raw=customer_days(decode_valid_records(raw, versions, pruned_schema)),
        invalid=rejected.filter(F.isnotnull("day_key")),
    )
    customers = activity.groupBy("day_key", "customer_id").agg(
        F.bool_or(F.col("source") == "raw").alias("counted")
    )
    lost_count = F.count_if(~F.col("counted"))
    return customers.groupBy("day_key").agg(
        F.count_if("counted").alias("counted_users"),
        lost_count.alias("lost_users"),
        (lost_count / F.count("*")).alias("lost_share"),
    )


def find_count_regressions(changelog: DataFrame) -> DataFrame:
    """Find updates that decreased a day's count. Distinct counts only increase, so each indicates state loss."""
    order_cols = ["msg_offset", "msg_partition", "unique_users", "updated_at"]
    changes = changes_by_day(changelog).withColumn(
        "slice", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    )
    regressions = with_next_row(changes, ["day_key"], order_cols).filter(
        F.col("next.unique_users") < F.col("unique_users")
    )
    return regressions.select(
        "day_key", "next.*", F.col("unique_users").alias("previous_users")
    )


def audit_delivery(messages: DataFrame, **outputs: DataFrame) -> DataFrame:
    """Count a topic's messages, each output's rows, and lost or duplicated messages per partition.

    Outputs include their source message positions. Each position should appear exactly once across all outputs.
    """
    tables = {"messages": messages, **outputs}
    by_position = union_topics(
        **{name: df.select(*POSITION_COLUMNS) for name, df in tables.items()}
    ).groupBy(*POSITION_COLUMNS)
    counts = by_position.agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in tables)
    )
    count_diff = sum(F.col(name) for name in outputs) - F.col("messages")
    return counts.groupBy("msg_partition").agg(
        *(F.sum(name).alias(name) for name in tables),
        F.count_if(count_diff < 0).alias("lost"),
        F.count_if(count_diff > 0).alias("repeated"),
    )
