"""Replay captured tables as incremental job input without modifying any rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.times import DAY, timestamp_literal, period_start
from clickspark.operators.events import arrival_time
from clickspark.operators.rows import repartition_small_input
from clickspark.schemas import ENRICHED_EVENT
from clickspark.sources.captures import read_events, read_table
from clickspark.sources.files import Location
from clickspark.sources.inputs import write_event_files
from clickspark.sources.tables import ROW_GROUP_BYTES, AppendTable
from clickspark.sources.topics import FolderTopic
from clickspark.streaming.runtime import StreamingJob, StreamOptions
from clickspark.workspace import create_scratch_folder

RUNS = 2

# Matches characters that could make Spark treat a file as hidden or compressed.
_UNSAFE_FILE_NAME_PATTERN = re.compile(r"^[_.]|\.(?!(?:jsonl?|ndjson|txt|log)$)")


class Playback:
    """Replay captured data through a streaming job, restarting it midway.

    The job processes the earlier half of each input table and stops. The later half is delivered
    while it is stopped, and the job then restarts from its checkpoint.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._outputs = create_scratch_folder(spark, "job")
        self._inputs = create_scratch_folder(spark, "playback")
        self._couriers: list[Callable[[int], None]] = []

    def path(self, name: str) -> str:
        """Return the path for a named job output."""
        return (self._outputs / name).path

    def output_topic(self, name: str) -> FolderTopic:
        """Create a topic for a named job output."""
        return FolderTopic(self._spark, self.path(name))

    def topic(self, table: str, messages: DataFrame | None = None) -> FolderTopic:
        """Return a topic that replays a message table. Pass `messages` to supply rows with a custom `part` column."""
        if messages is None:
            messages = with_part(
                read_table(self._spark, self._data_dir, table), F.col("record_ts"), RUNS
            )
        return FolderTopic(self._spark, self._hold(table, messages))

    def requests(self, stop_at: datetime | None = None) -> AppendTable:
        """Return a table that replays the requests in two batches, split at `stop_at` or the time range's midpoint."""
        requests = read_table(self._spark, self._data_dir, "collect_requests")
        received_at = F.col("received_at")
        if stop_at:
            batched = requests.withColumn(
                "part", (received_at >= timestamp_literal(stop_at)).cast("int")
            )
        else:
            batched = with_part(requests, received_at, RUNS)
        return AppendTable(
            self._spark,
            self._hold("requests", repartition_small_input(batched, "request_id")),
            requests.schema,
        )

    def events(self, *fields: str) -> AppendTable:
        """Return a table that replays the enriched events in arrival order, optionally projected to `fields`."""
        events = read_events(self._spark, self._data_dir)
        batched = _select_fields(with_part(events, arrival_time(), RUNS), fields)
        return AppendTable(self._spark, self._hold("events", batched), events.schema)

    def event_files(self) -> str:
        """Return an input directory that receives each event file as one plain file with its name URL-encoded."""
        staging_dir = self._inputs / "held" / "files"
        input_dir = self._inputs / "files"
        write_event_files(
            read_table(self._spark, self._data_dir, "event_lines"),
            staging_dir.path,
            split=False,
        )
        input_dir.create_folder()

        def deliver_batch(batch_index: int) -> None:
            for folder in staging_dir.names()[batch_index::RUNS]:
                (part_file,) = (staging_dir / folder).names()
                name = quote(unquote(folder.removeprefix("file_name=")), safe="")
                (staging_dir / folder / part_file).move_to(
                    input_dir
                    / _UNSAFE_FILE_NAME_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", name)
                )

        self._couriers.append(deliver_batch)
        return input_dir.path

    def run(
        self, start_job: Callable[[StreamOptions], StreamingJob], runs: int = RUNS
    ) -> None:
        """For each run, deliver the next batch, start the job, and wait for it to process all available input."""
        with self._inputs:
            for batch_index in range(runs):
                for deliver_batch in self._couriers:
                    deliver_batch(batch_index)
                start_job(StreamOptions(self.path("checkpoint"), drain=True)).wait()

    def _hold(self, name: str, df: DataFrame) -> str:
        staging_dir = self._inputs / "held" / name
        input_dir = self._inputs / name
        _write_parts(df, staging_dir)
        input_dir.create_folder()

        def deliver_batch(batch_index: int) -> None:
            if (staging_dir / f"part={batch_index}").exists():
                (staging_dir / f"part={batch_index}").move_to(
                    input_dir / f"part-{batch_index}"
                )

        self._couriers.append(deliver_batch)
        return input_dir.path


def daily_loads(
    events: DataFrame, fields: Sequence[str], num_batches: int = 3
) -> Iterator[tuple[str, DataFrame]]:
    """Yield `fields` of enriched events as named batches of whole arrival dates, oldest first, each in its own files."""
    with create_scratch_folder(events.sparkSession, "loads") as folder:
        _write_parts(
            _select_fields(
                with_part(events, period_start(arrival_time(), DAY), num_batches),
                fields,
            ),
            folder,
        )
        for batch_index in range(num_batches):
            batch_table = AppendTable(
                events.sparkSession,
                (folder / f"part={batch_index}").path,
                events.schema,
            )
            yield f"load-{batch_index}", batch_table.read()


def with_part(df: DataFrame, time_col: Column, num_batches: int) -> DataFrame:
    """Add a `part` batch index by bucketing `time_col` into equal-width intervals. Null timestamps go in batch 0."""
    epoch_seconds = F.unix_seconds(time_col)
    min_ts, max_ts = (
        df.select(epoch_seconds.alias("moment"))
        .agg(F.min("moment"), F.max("moment"))
        .first()
    )
    if min_ts is None:
        return df.withColumn("part", F.lit(0))
    return df.withColumn(
        "part",
        F.coalesce(
            F.floor((epoch_seconds - min_ts) * num_batches / (max_ts - min_ts + 1)),
            F.lit(0),
        ),
    )


def _select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Prune fields that the job does not read to avoid copying them."""
    return (
        df.to(ENRICHED_EVENT.only(*fields).spark_type.add("part", "long"))
        if fields
        else df
    )


def _write_parts(df: DataFrame, folder: Location) -> None:
    df.write.mode("append").partitionBy("part").option(
        "parquet.block.size", ROW_GROUP_BYTES
    ).parquet(folder.path)
