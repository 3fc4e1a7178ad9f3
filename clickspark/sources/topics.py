"""Message topics backed by Kafka or a directory of Parquet files.

Both backends are read with the `MESSAGE_COLUMNS` schema, so every job works with either. Publishing
requires `msg_key`, `msg_value` and `headers` columns; `record_ts` defaults to the current time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators.rows import ROW_BITS, row_index_in_partition
from clickspark.session import configure
from clickspark.sources.captures import MESSAGE_COLUMNS
from clickspark.sources.files import Location
from clickspark.sources.tables import AppendTable

ORIGIN_COLUMNS = "origin_partition int, origin_offset bigint"

# Maps the column names of Spark's Kafka connector to this library's message columns.
_KAFKA_NAMES = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "timestamp": "record_ts",
    "key": "msg_key",
    "value": "msg_value",
    "headers": "headers",
}


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Read messages as a stream. `from_latest` skips those that exist when `checkpoint` is first used."""

    def publish(self, messages: DataFrame, load: str) -> bool:
        """Append messages. Return False if the load was detected as already published and skipped."""


class FolderTopic:
    """A file-backed topic. Each load is published exactly once, and extra columns are preserved."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.name = path.rstrip("/").rsplit("/", 1)[-1]
        self._table = AppendTable(spark, path, MESSAGE_COLUMNS)

    def read(self, extra_columns: str | None = None) -> DataFrame:
        """Read messages, optionally including `extra_columns` (DDL) that were published with them."""
        if extra_columns:
            return AppendTable(
                self.spark, self.path, f"{MESSAGE_COLUMNS}, {extra_columns}"
            ).read()
        return self._table.read()

    def read_at_origin(self, extra_columns: str | None = None) -> DataFrame:
        """Read messages derived from an upstream topic, using their upstream partition and offset."""
        messages = self.read(", ".join(filter(None, [ORIGIN_COLUMNS, extra_columns])))
        return messages.drop("msg_partition", "msg_offset").withColumnsRenamed(
            {"origin_partition": "msg_partition", "origin_offset": "msg_offset"}
        )

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        messages = self._table.stream()
        if not from_latest:
            return messages
        saved = json.loads(
            Location(self.spark, checkpoint).remember(
                f"backlog-ends-{self.name}", self._end_offsets
            )
        )
        end_offsets = F.map_from_arrays(
            *(
                F.lit(saved[key]).cast("array<long>")
                for key in ("partitions", "offsets")
            )
        )
        end_offset = F.try_element_at(end_offsets, F.col("msg_partition"))
        return messages.filter(end_offset.isNull() | (F.col("msg_offset") > end_offset))

    def publish(self, messages: DataFrame, load: str) -> bool:
        # Each task writes one topic partition. Offsets increase across loads to preserve update order.
        with_offsets = messages.withColumnsRenamed(
            {"msg_partition": "origin_partition", "msg_offset": "origin_offset"}
        ).withColumns(
            {
                "topic": F.lit(self.name),
                "record_ts": (
                    F.col("record_ts")
                    if "record_ts" in messages.columns
                    else F.current_timestamp()
                ),
                "msg_partition": F.spark_partition_id(),
                "msg_offset": row_index_in_partition()
                + (self._table.load_count() << ROW_BITS),
            }
        )
        return self._table.append(with_offsets, load)

    def _end_offsets(self) -> str:
        """Return the maximum offset of each partition as JSON."""
        end_offsets = dict(
            self.read().groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        )
        return json.dumps(
            {"partitions": list(end_offsets), "offsets": list(end_offsets.values())}
        )


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's `spark-sql-kafka-0-10` package."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark, self.name = configure(spark), name
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def read_options(self, from_latest: bool = False) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        starting_offsets = "latest" if from_latest else "earliest"
        return {
            "subscribe": self.name,
            "includeHeaders": "true",
            "startingOffsets": starting_offsets,
            **self._options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"topic": self.name, "kafka.compression.type": "snappy", **self._options}

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.load(format="kafka", **self.read_options(from_latest))
        )

    def publish(self, messages: DataFrame, load: str) -> bool:
        to_kafka_columns(messages).write.save(
            format="kafka", mode="append", **self.write_options()
        )
        return True


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to this library's message column names."""
    return records.select(
        *(F.col(kafka_name).alias(name) for kafka_name, name in _KAFKA_NAMES.items())
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Select the columns for Spark's Kafka sink. Partitions, offsets and timestamps are assigned on write."""
    return messages.select(
        *(F.col(_KAFKA_NAMES[name]).alias(name) for name in ("key", "value", "headers"))
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic at `kafka://host:port[,host:port]/name[?option=value]`, or a file-backed one at a path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, uri)
