"""Readers and writers for client input: request bodies and exported event files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clickspark.operators.rows import row_index_in_partition
from clickspark.session import configure
from clickspark.sources.captures import REQUEST_COLUMNS
from clickspark.sources.files import Location
from clickspark.sources.tables import ANY_FILE_AGE, AppendTable
from clickspark.workspace import materialize

RequestFormat = Literal["parquet", "text"]

_BYTE_ORDER_MARK = "\ufeff"


def read_requests(
    spark: SparkSession,
    path: str,
    file_format: RequestFormat = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read a directory of requests as `request_id`, `received_at` and `body`.

    Parquet files contain those columns. In text format, each file is one request body; its ID is a hash
    of the file path and its timestamp is the file's modification time.
    """
    if file_format == "parquet":
        table = AppendTable(spark, path, REQUEST_COLUMNS)
        return table.stream() if streaming else table.read()
    reader = _reader(spark, streaming)
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def read_event_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read every line from a directory of JSON Lines files as `file_name` and `line_text`.

    The directory contains either plain files or the partitioned output of `write_event_files`. A leading
    byte order mark (BOM) identifies a file's encoding and is not part of its first line.
    """
    reader = _reader(spark, streaming)
    if Location(spark, path).count("file_name=*"):
        return reader.schema("line_text string, file_name string").text(path)
    lines = reader.text(path, recursiveFileLookup=True)
    escaped_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return lines.select(
        F.url_decode(escaped_name).alias("file_name"), F.col("value").alias("line_text")
    )


def write_event_files(lines: DataFrame, path: str, split: bool = True) -> None:
    """Write lines to text files in `line_no` order so that they round-trip exactly.

    Each file becomes a partition directory, `file_name=<name>`, of consecutive part files so that large
    files can be processed in parallel. With `split=False`, each directory contains a single part file.
    """
    sort_keys = ("file_name", "line_no")
    line_text = F.col("line_text")
    has_bom = line_text.startswith(_BYTE_ORDER_MARK)
    first_line_aggs = F.min("line_no").alias("line_no"), F.min_by(
        has_bom, "line_no"
    ).alias("opens")
    first_lines = lines.groupBy("file_name").agg(*first_line_aggs)
    lines = lines.join(
        materialize(first_lines.filter("opens")), list(sort_keys), "left"
    )
    partitioned_lines = (
        lines.repartitionByRange(*sort_keys)
        if split
        else lines.repartition("file_name")
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(*sort_keys)
    # Readers strip one BOM from the start of each part file, so a first line with its own BOM needs an extra one.
    needs_extra_bom = (row_index_in_partition() == 0) & has_bom | F.col("opens")
    escaped_text = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line_text)
    ).otherwise(line_text)
    sorted_lines.select(escaped_text.alias("line_text"), "file_name").write.partitionBy(
        "file_name"
    ).text(path)


def _reader(spark: SparkSession, streaming: bool) -> DataFrameReader | DataStreamReader:
    return (
        configure(spark).readStream.option("maxFileAge", ANY_FILE_AGE)
        if streaming
        else configure(spark).read
    )
