"""Batch maintenance of stored events: incremental merges, small-file compaction and retention checks."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clickspark.functions.times import timestamp_literal
from clickspark.operators.events import event_time
from clickspark.operators.rows import prune_to_incoming
from clickspark.operators.timeline import with_running_total
from clickspark.schemas import ENRICHED_EVENT, RAW_EVENT
from clickspark.session import configure
from clickspark.sources.files import Location
from clickspark.sources.lake import (
    PARTITION_FORMATS,
    Lake,
    partition_date,
    folder_start,
)
from clickspark.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

COMPACT_RECORDS_PER_FILE = 1_000_000

_FILE_SLICES = 256


class CompactionError(RuntimeError):
    """Raised when the record count of the compacted files does not match the source."""


def read_daily_table(
    spark: SparkSession, path: str, columns: StructType = ENRICHED_EVENT.spark_type
) -> DataFrame:
    """Read a Parquet table partitioned by `event_date`."""
    schema = StructType([*columns, StructField("event_date", DateType())])
    return configure(spark).read.schema(schema).parquet(path)


def create_event_table(events: DataFrame, path: str) -> None:
    """Create a table of deduplicated enriched events, partitioned by event date."""
    _write_by_date(
        _deduplicate_with_event_date(events).drop("copies"), path, "errorifexists"
    )


def merge_events(incoming: DataFrame, path: str) -> DataFrame:
    """Insert events that are not yet in the table, and return the `inserted` and `skipped` counts per date.

    Only the partitions of the incoming dates are read, and existing files are never rewritten. Merging the
    same load again inserts only the events that an interrupted run did not write.
    """
    Location(incoming.sparkSession, path).create_folder()
    table = read_daily_table(incoming.sparkSession, path)

    def flag_existing(deduplicated: DataFrame) -> DataFrame:
        existing = prune_to_incoming(table, deduplicated, "event_date").select(
            *RAW_EVENT.names, F.lit(True).alias("known")
        )
        return deduplicated.join(existing, RAW_EVENT.names, "left")

    with cached(_deduplicate_with_event_date(incoming)) as deduplicated, cached(
        flag_existing(deduplicated)
    ) as flagged:
        inserted_count = F.count_if(F.isnull("known"))
        counts = flagged.groupBy("event_date").agg(
            inserted_count.alias("inserted"),
            (F.sum("copies") - inserted_count).alias("skipped"),
        )
        report = materialize(counts)
        _write_by_date(
            flagged.filter(F.isnull("known")).drop("copies", "known"), path, "append"
        )
    return report


def compact_lake(
    source: Lake,
    columns: StructType,
    path: str,
    records_per_file: int = COMPACT_RECORDS_PER_FILE,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compact an hourly lake, or only the given `days`, into a new folder with the fewest Parquet files per day.

    The output is moved to `path` only after its record counts are validated against the source, which
    is not modified. Returns the `records`, `source_folders` and `source_files` counts per date.
    """
    target = Location(source.spark, path)
    if target.exists():
        raise FileExistsError(path)
    if days is not None and not days:
        raise ValueError("no day was chosen; None stands for all days")
    with target.parent().new_scratch_folder("_compacting") as staging_dir:
        split_counts = _write_compacted(
            _read_with_lineage(source.read(columns, days), columns),
            columns,
            staging_dir,
            records_per_file,
        )
        staging_dir.move_to(target)
    return split_counts.groupBy("event_date").agg(
        F.sum("records").alias("records"),
        F.count_distinct(F.struct("folder")).alias("source_folders"),
        F.count_distinct("source_file").alias("source_files"),
    )


def merge_late_records(
    source: Lake,
    columns: StructType,
    path: str,
    records_per_file: int = COMPACT_RECORDS_PER_FILE,
) -> DataFrame:
    """Merge late-arriving hourly files into a compacted lake, and return the number of records `added` per date.

    Compacted records store their source file id, so each partition tracks which files it contains and reruns
    are idempotent. Unaffected partitions are not rewritten. Each changed partition is swapped in with two renames
    after its record count is validated, and its previous files are archived under `_replaced`.
    """
    spark = source.spark
    table = Location(source.spark, path)
    table.create_folder()
    _recover_partition_swaps(table)
    lineage_schema = StructType([*columns, StructField("source_file", LongType())])
    daily = read_daily_table(spark, path, lineage_schema)
    source_files = source.files().select(
        _file_id(F.col("file_name")), partition_date().alias("event_date")
    )
    new_files = materialize(
        source_files.join(
            daily.select("source_file").distinct(), "source_file", "left_anti"
        )
    )

    hourly = prune_to_incoming(
        _read_with_lineage(source.read(columns), columns), new_files, "event_date"
    )
    late_records = hourly.join(new_files, "source_file", "left_semi").select(
        daily.columns
    )
    changed_dates = new_files.select(F.col("event_date").alias("changed")).distinct()
    existing = prune_to_incoming(daily, new_files, "event_date").join(
        changed_dates, F.expr("event_date <=> changed"), "left_semi"
    )

    with create_scratch_folder(spark, "dates") as scratch_dir, (
        table / "_staging"
    ).new_scratch_folder("dates") as staging_dir:
        # Write and reread the records, because compaction numbers them in scan order, which a join would break.
        late_records.union(existing).write.mode("append").partitionBy(
            "event_date"
        ).parquet(scratch_dir.path)
        records = read_daily_table(spark, scratch_dir.path, lineage_schema)
        added_counts = (
            records.join(new_files, "source_file", "left_semi")
            .groupBy("event_date")
            .agg(F.count("*").alias("added"))
        )
        report = materialize(added_counts)
        _write_compacted(
            records.withColumn("split", _split_id()),
            columns,
            staging_dir,
            records_per_file,
        )
        for partition in staging_dir.names():
            if (table / partition).exists():
                (table / "_swapping").create_folder()
                (table / partition).move_to(table / "_swapping" / partition)
            (staging_dir / partition).move_to(table / partition)
    _recover_partition_swaps(table)
    return report


def expiry_report(
    source: Lake, columns: StructType, path: str, limit: datetime
) -> DataFrame:
    """Report which hourly folders are safe to delete because all their records are in the compacted lake.

    A `folder` that ends after `limit`, or contains undated records, is 'current'. The others are 'safe', or 'held'
    if any of their `records` are `missing`. Records are compared on all columns, and each duplicate must be present.
    """
    hourly = source.read(columns).withColumn("event_date", partition_date())
    is_expired = F.coalesce(
        folder_start() <= timestamp_literal(limit - source.folder_width), F.lit(False)
    )
    daily = read_daily_table(source.spark, path, columns).filter(
        F.col("event_date") <= F.to_date(timestamp_literal(limit))
    )
    compacted = prune_to_incoming(
        daily, source.files().select(partition_date().alias("event_date")), "event_date"
    )
    record_groups = (
        hourly.filter(is_expired)
        .unionByName(compacted, allowMissingColumns=True)
        .groupBy(*columns.names, "event_date")
    )
    record_counts = record_groups.agg(
        F.max("folder").alias("folder"),
        F.count("folder").alias("records"),
        F.greatest(F.count("folder") - F.count_if(F.isnull("folder")), F.lit(0)).alias(
            "missing"
        ),
    )
    expired_folders = (
        record_counts.filter("records > 0")
        .groupBy("folder")
        .agg(*(F.sum(n).alias(n) for n in ("records", "missing")))
    )
    current_folders = (
        hourly.filter(~is_expired).groupBy("folder").agg(F.count("*").alias("records"))
    )
    outcome = (
        F.when(F.isnull("missing"), "current")
        .when(F.col("missing") == 0, "safe")
        .otherwise("held")
    )
    return expired_folders.unionByName(
        current_folders, allowMissingColumns=True
    ).withColumn("outcome", outcome)


def _read_with_lineage(hourly: DataFrame, columns: StructType) -> DataFrame:
    """Select the records of an hourly lake with their `event_date` and source folder, file and split."""
    lineage_columns = _file_id(F.col("_metadata.file_name")), _split_id().alias("split")
    return hourly.select(
        *columns.names, "folder", partition_date().alias("event_date"), *lineage_columns
    )


def _file_id(file_name: Column) -> Column:
    return F.xxhash64(*PARTITION_FORMATS, file_name).alias("source_file")


def _split_id() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_block_start")


def _write_compacted(
    records: DataFrame,
    columns: StructType,
    staging_dir: Location,
    records_per_file: int,
) -> DataFrame:
    """Compact records coming directly from a file scan, validate the output, and return the record count per split."""
    spark = records.sparkSession
    lineage_columns = (
        F.max(name).alias(name)
        for name in ("folder", "source_file")
        if name in records.columns
    )
    split_counts, metrics = materialize_with_metrics(
        records.groupBy("event_date", "split").agg(
            F.count("*").alias("records"), *lineage_columns
        ),
        records=F.coalesce(F.sum("records"), F.lit(0)),
    )
    num_partitions = (
        spark.sparkContext.defaultParallelism + metrics["records"] // records_per_file
    )
    repartitioned = _deal_to_files(records, split_counts, records_per_file).repartition(
        num_partitions, "event_date", "file_no"
    )
    writer = (
        repartitioned.select(*columns.names, "source_file", "event_date")
        .write.mode("append")
        .partitionBy("event_date")
    )
    writer.option("maxRecordsPerFile", records_per_file).parquet(staging_dir.path)
    _validate_record_counts(
        split_counts, read_daily_table(spark, staging_dir.path, columns)
    )
    return split_counts


def _recover_partition_swaps(table: Location) -> None:
    """Archive the old partitions of completed swaps, and roll back any interrupted swap."""
    for partition in (table / "_swapping").names():
        if (table / partition).exists():
            (table / "_replaced").create_folder()
            (table / "_swapping" / partition).move_to(
                table / "_replaced" / f"{partition}-{uuid.uuid4().hex}"
            )
        else:
            (table / "_swapping" / partition).move_to(table / partition)


def _deduplicate_with_event_date(events: DataFrame) -> DataFrame:
    deduplicated = events.groupBy(*RAW_EVENT.names).agg(
        F.min("metadata").alias("metadata"), F.count("*").alias("copies")
    )
    return deduplicated.withColumn("event_date", F.to_date(event_time()))


def _write_by_date(events: DataFrame, path: str, mode: str) -> None:
    events.hint("rebalance", "event_date").write.mode(mode).partitionBy(
        "event_date"
    ).parquet(path)


def _deal_to_files(
    records: DataFrame, files: DataFrame, records_per_file: int
) -> DataFrame:
    """Assign `file_no` so that all but the last file of each date are full, without sorting the records.

    A running total of record counts gives each input split its row range within the date. One task reads a whole
    split, so its row ids are consecutive, and taking them modulo its record count numbers them from 0 without gaps.
    """
    sliced = files.withColumn("slice", F.pmod("split", F.lit(_FILE_SLICES)))
    running_totals = with_running_total(
        sliced, ["event_date"], [F.col("split")], F.col("records")
    )
    spans = running_totals.select(
        "split", F.struct("records", "running_total").alias("span")
    )
    with_spans = records.withColumn("row_id", F.monotonically_increasing_id()).join(
        spans, "split"
    )
    row_index = (
        F.col("span.running_total") - 1 - F.col("row_id") % F.col("span.records")
    )
    return with_spans.withColumn("file_no", F.floor(row_index / records_per_file))


def _validate_record_counts(expected: DataFrame, written: DataFrame) -> None:
    signed_counts = expected.select("event_date", "records").union(
        written.select("event_date", F.lit(-1))
    )
    mismatch = (
        signed_counts.groupBy("event_date")
        .agg(F.sum("records").alias("lost"))
        .filter(F.col("lost") != 0)
        .first()
    )
    if mismatch:
        raise CompactionError(
            f"the record count of {mismatch.event_date} is off by {-mismatch.lost}"
        )
