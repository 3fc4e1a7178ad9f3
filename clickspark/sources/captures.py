"""Readers for captures: directories with one Parquet table, `<name>.parquet`, per clickstream pipeline stage.

- `schema_versions`: the registered Avro schemas.
- `collect_requests`: the collector requests, each expected to contain a JSON array of events.
- `event_lines`: the lines of exported JSON Lines event files.
- `raw_messages`, `enriched_messages`: the framed Avro events before and after enrichment.
- `invalid_messages`: the dead-letter messages, as JSON with the error in a header.
- `unique_user_messages`: the changelog of daily customer counts.
- `latest_events`: the decoded enriched events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickspark.functions.headers import HEADERS_TYPE
from clickspark.schemas import ENRICHED_EVENT, Registration, SchemaCatalog, SchemaError
from clickspark.session import configure

REQUEST_COLUMNS = "request_id bigint, received_at timestamp, body string"
LINE_COLUMNS = "file_name string, line_no bigint, line_text string"
SCHEMA_COLUMNS = "schema_id bigint, subject string, version_no int, schema_text string"
MESSAGE_COLUMNS = (
    "msg_offset bigint, msg_partition int, topic string, record_ts timestamp, "
    f"msg_key binary, msg_value binary, headers {HEADERS_TYPE}"
)

TABLES: dict[str, str | StructType] = {
    "schema_versions": SCHEMA_COLUMNS,
    "collect_requests": REQUEST_COLUMNS,
    "event_lines": LINE_COLUMNS,
    "raw_messages": MESSAGE_COLUMNS,
    "invalid_messages": MESSAGE_COLUMNS,
    "enriched_messages": MESSAGE_COLUMNS,
    "unique_user_messages": MESSAGE_COLUMNS,
    "latest_events": ENRICHED_EVENT.spark_type,
}

MAX_SCHEMAS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a capture table with an explicit schema to avoid a schema inference job."""
    return (
        configure(spark).read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored enriched events from a capture."""
    return read_table(spark, data_dir, "latest_events")


def read_catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    """Read the catalog of writer schemas for a capture's messages."""
    return load_catalog(read_table(spark, data_dir, "schema_versions"))


def load_catalog(schema_versions: DataFrame) -> SchemaCatalog:
    """Collect the registered schemas to the driver, where they are needed to build a job's plan."""
    rows = schema_versions.select(
        "schema_id", "subject", "version_no", "schema_text"
    ).take(MAX_SCHEMAS + 1)
    if len(rows) > MAX_SCHEMAS:
        raise SchemaError(
            f"more than {MAX_SCHEMAS} schemas; pass only the subjects that the job needs"
        )
    return SchemaCatalog(Registration(*row) for row in rows)
