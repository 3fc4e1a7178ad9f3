"""A lake: record files in folders like `year=2024/month=12/day=30/hour=05`, in UTC."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from clickspark.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    to_utc,
    timestamp_literal,
    period_start,
)
from clickspark.session import configure
from clickspark.sources.files import Location
from clickspark.sources.tables import to_struct_type

# Partition columns, in path order, and their date format patterns.
PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
RECORDS_PER_FILE = 1000

# Spark bundles the Avro file format, but only the separate Avro package registers its short name.
_SPARK_FORMATS = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "json": "json",
    "parquet": "parquet",
}


@dataclass(frozen=True)
class Lake:
    """A time-partitioned lake dataset. Records with a null timestamp go to Spark's default partition."""

    spark: SparkSession
    path: str
    file_format: Literal["avro", "json", "parquet"] = "avro"
    records_per_file: int = RECORDS_PER_FILE
    folder_width: timedelta = HOUR

    def __post_init__(self) -> None:
        if (
            self.folder_width < HOUR
            or self.folder_width % HOUR
            or DAY % self.folder_width
        ):
            raise ValueError(
                "a folder must span a whole number of hours that divides a day"
            )

    def write(self, records: DataFrame, time_col: Column) -> None:
        """Append records, partitioned by `time_col`."""
        if self._is_streamed():
            raise ValueError(
                f"a stream writes {self.path}, and readers would not see files added beside it"
            )
        self._set_up(self._arrange(records, time_col).write).mode("append").save()

    def stream_writer(self, records: DataFrame, time_col: Column) -> DataStreamWriter:
        """Return a streaming file sink writer. The sink's commit log provides exactly-once output."""
        return self._set_up(self._arrange(records, time_col).writeStream)

    def read(
        self, schema: str | StructType, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read records with `schema`, plus the partition columns and the partition path as `folder`.

        If `days` is given, partitions for other days are pruned without being listed.
        """
        partition_fields = [
            StructField(name, StringType()) for name in PARTITION_FORMATS
        ]
        reader = configure(self.spark).read.format(_SPARK_FORMATS[self.file_format])
        reader = reader.schema(
            StructType([*to_struct_type(schema).fields, *partition_fields])
        )
        if days is None:
            records = reader.load(self.path)
        elif self._is_streamed():
            # Only the commit log identifies committed files, and Spark uses it only when loading the root path.
            records = reader.load(self.path).filter(partition_date().isin(*days))
        else:
            root = Location(self.spark, self.path)
            day_dirs = (
                root / f"year={day.year:04}/month={day.month:02}/day={day.day:02}"
                for day in set(days)
            )
            records = reader.load(
                [day_dir.path for day_dir in day_dirs if day_dir.exists()],
                basePath=self.path,
            )
        partition_path = F.format_string(
            "/".join(f"{name}=%s" for name in PARTITION_FORMATS), *PARTITION_FORMATS
        )
        return records.withColumn(
            "folder", F.when(F.col("year").isNotNull(), partition_path)
        )

    def read_range(
        self, schema: str | StructType, time_col: Column, start: datetime, end: datetime
    ) -> DataFrame:
        """Read records with `time_col` in `[start, end)`, scanning only the overlapping partitions."""
        first, last = (
            ts - (ts - EPOCH) % self.folder_width
            for ts in (to_utc(start), to_utc(end) - timedelta(microseconds=1))
        )
        days = [
            date.fromordinal(ordinal)
            for ordinal in range(first.toordinal(), last.toordinal() + 1)
        ]
        hour_bounds = (f"{ts.year:04}{ts:%m%d%H}" for ts in (first, last))
        pruned = self.read(schema, days).filter(
            F.concat(*PARTITION_FORMATS).between(*hour_bounds)
        )
        return pruned.filter(
            (time_col >= timestamp_literal(start)) & (time_col < timestamp_literal(end))
        )

    def files(self) -> DataFrame:
        """List the `file_name` and partition values of every file without reading its contents."""
        listing = configure(self.spark).read.format("binaryFile").load(self.path)
        suffix = F.substring_index("path", "/", -len(PARTITION_FORMATS) - 1)
        cols = (
            F.regexp_substr(suffix, F.lit(rf"(?<={name}=)[-+\d]+(?=/)")).alias(name)
            for name in PARTITION_FORMATS
        )
        return listing.select(
            F.substring_index("path", "/", -1).alias("file_name"), *cols
        )

    def _is_streamed(self) -> bool:
        return (Location(self.spark, self.path) / "_spark_metadata").exists()

    def _arrange(self, records: DataFrame, time_col: Column) -> DataFrame:
        # Rebalancing colocates each partition's records to avoid small files, but splits skewed partitions.
        df = records.withColumn(
            "folder_start", period_start(time_col, self.folder_width)
        )
        partition_cols = {
            name: F.date_format("folder_start", pattern)
            for name, pattern in PARTITION_FORMATS.items()
        }
        return (
            df.hint("rebalance", "folder_start")
            .withColumns(partition_cols)
            .drop("folder_start")
        )

    def _set_up(self, writer):
        writer = writer.format(_SPARK_FORMATS[self.file_format]).partitionBy(
            *PARTITION_FORMATS
        )
        return writer.options(path=self.path, maxRecordsPerFile=self.records_per_file)


def partition_date() -> Column:
    """Return the date of a record's partition, or null for the default partition (null timestamps)."""
    return F.concat_ws("-", "year", "month", "day").try_cast("date")


def folder_start() -> Column:
    """Return the start timestamp of a record's partition."""
    return F.timestamp_add(
        "hour", F.col("hour").cast("int"), partition_date().cast("timestamp")
    )
