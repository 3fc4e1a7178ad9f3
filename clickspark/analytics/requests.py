"""Collector request metrics: validation failures, schema drift and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.json_values import json_type
from clickspark.functions.times import hour_start
from clickspark.operators.ingest import is_first_request_row, split_requests, validate
from clickspark.schemas import RECORD, RecordSchema


def collector_health(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report hourly counts of refused, empty and partially rejected requests, and the maximum batch size."""
    is_first_row = is_first_request_row()
    is_rejected = F.isnotnull("error")
    validated = validate(split_requests(requests), schema)
    return validated.groupBy(hour_start(F.col("received_at")).alias("hour_start")).agg(
        F.count_if(is_first_row).alias("requests"),
        F.count_if(F.isnull("batch_size")).alias("refused"),
        F.count_if(F.col("batch_size") == 0).alias("empty"),
        F.count_distinct(F.when(is_rejected, F.col("request_id"))).alias(
            "with_rejects"
        ),
        F.count_if(F.isnotnull("pos") & ~is_rejected).alias("valid_events"),
        F.count_if(is_rejected).alias("invalid_events"),
        F.max("batch_size").alias("largest_batch"),
    )


def violation_counts(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count each schema violation per day. `only_fault` counts the events that fixing it alone would recover."""
    rejected = validate(split_requests(requests), schema).filter(F.isnotnull("error"))
    violations = rejected.select(
        "request_id", "received_at", F.array_compact("faults").alias("faults")
    )
    exploded = violations.select("*", F.explode_outer("faults").alias("fault"))
    return exploded.groupBy(
        F.to_date("received_at").alias("received_date"), "fault"
    ).agg(
        F.count("*").alias("elements"),
        F.count_if(F.array_size("faults") == 1).alias("only_fault"),
        F.count_distinct("request_id").alias("requests"),
    )


def schema_drift(requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Profile the keys and JSON types at the top level of events and in their declared nested records.

    Validation silently drops unknown keys, so use this report to detect misspelled and new fields.
    """
    parents = {"$": schema.fields} | {
        field.name: field.fields for field in schema.fields if field.kind == RECORD
    }
    parent_structs = (
        F.struct(
            F.lit(parent).alias("parent"),
            F.lit([field.name for field in fields]).alias("names"),
            F.try_variant_get(
                "element",
                "$" if parent == "$" else f"$.{parent}",
                "map<string, variant>",
            ).alias("sent"),
        )
        for parent, fields in parents.items()
    )
    observed_fields = (
        split_requests(requests)
        .select("received_at", F.inline(F.array(*parent_structs)))
        .select(
            "received_at", "parent", "names", F.explode("sent").alias("field", "value")
        )
    )
    return observed_fields.groupBy(
        "parent",
        "field",
        json_type(F.col("value")).alias("json_type"),
        F.array_contains("names", F.col("field")).alias("declared"),
    ).agg(
        F.count("*").alias("occurrences"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def schema_change_impact(
    requests: DataFrame, current: RecordSchema, candidate: RecordSchema
) -> DataFrame:
    """Validate requests against both schemas and count elements by their first error under each.

    A row with a `candidate_error` but no `current_error` counts events that the change would reject.
    """
    elements = split_requests(requests).filter(F.isnotnull("pos"))
    baseline = validate(elements, current).select(
        "request_id", "element", F.col("error").alias("current_error")
    )
    by_error_pair = validate(baseline, candidate).groupBy(
        "current_error", F.col("error").alias("candidate_error")
    )
    return by_error_pair.agg(
        F.count("*").alias("elements"), F.count_distinct("request_id").alias("requests")
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find request bodies received more than once, each identified by its first request id.

    Each retry gets a new correlation id, so these requests are the source of duplicates in the topics.
    Bodies are compared by their SHA-256 digest and never shuffled.
    """
    by_digest = requests.filter(F.octet_length("body") > 0).groupBy(
        F.unhex(F.sha2("body", 256)).alias("digest")
    )
    send_counts = by_digest.agg(
        F.min(F.struct("received_at", "request_id"))["request_id"].alias(
            "first_request_id"
        ),
        F.count("*").alias("sends"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return send_counts.filter(F.col("sends") > 1).drop("digest")
