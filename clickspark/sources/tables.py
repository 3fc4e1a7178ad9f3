"""Parquet tables with idempotent writes: each load is named, so a retried load is applied only once.

Each load is written to a staging directory and committed by renaming it, so readers never see a
partial load. Like Spark checkpoints, this requires a file system with atomic renames. A table supports
one writer at a time. Writers never list the table directory, and the load log is stored separately from
the data, so old load directories can be archived at any time. Committed data is never modified or deleted here.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from clickspark.operators.rows import join_totals
from clickspark.session import configure
from clickspark.sources.files import Location

BATCH_BYTES_PER_CORE = 128 * 2**20
ROW_GROUP_BYTES = 16 * 2**20
# With the default maxFileAge, a stream silently skips a moved-in file last modified over a week ago.
ANY_FILE_AGE = "36500d"

_LOAD_NAME = re.compile(r"\w[\w.-]*", re.ASCII)


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return a StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only Parquet table with atomic loads, supporting batch and streaming reads."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = configure(spark)
        self.folder = Location(spark, path)
        self.columns = to_struct_type(schema).toNullable()

    def load_count(self) -> int:
        """Count the load log entries. They are numbered contiguously, so exponential search finds the last."""
        bound = 1
        while self._entry(bound - 1).exists():
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda load_no: not self._entry(load_no).exists(),
        )

    def recent_loads(self) -> Iterator[str]:
        """Lazily yield the names of committed loads, newest first."""
        seen = set()
        for load_no in reversed(range(self.load_count())):
            # A load that was interrupted and retried has two log entries.
            if (load := self._entry(load_no).read_text()) not in seen and self.has(
                load
            ):
                seen.add(load)
                yield load

    def has(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        return self._files(load).exists() or (self.folder / "_added" / load).exists()

    def append(self, df: DataFrame, load: str) -> bool:
        """Append `df` as a load. Return False without evaluating it if the load is already committed."""
        if self.has(load):
            return False
        metrics = Observation()
        with (self.folder / "_staging").new_scratch_folder("load") as staging_dir:
            writer = df.observe(metrics, F.count("*").alias("rows")).write.mode(
                "append"
            )
            # Small row groups let downstream jobs split even a single file across tasks.
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                staging_dir.path
            )
            (self.folder / "_order").remember(str(self.load_count()), lambda: load)
            if metrics.get["rows"]:
                staging_dir.move_to(self._files(load))
        (self.folder / "_added" / load).create_folder()
        return True

    def read(self, *loads: str) -> DataFrame:
        """Read the given loads, or the whole table by default. A table that was never written reads as empty."""
        paths = [
            folder.path
            for folder in list(map(self._files, loads)) or [self.folder]
            if folder.exists()
        ]
        if paths:
            return self.spark.read.schema(self.columns).parquet(
                *paths, recursiveFileLookup=True
            )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.range(0).limit(0).select().to(self.columns)

    def stream(self) -> DataFrame:
        """Read the table as a stream, processing any backlog in micro-batches sized to the cluster."""
        self.folder.create_folder()
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(self.columns).option(
            "maxFileAge", ANY_FILE_AGE
        )
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        ).parquet(self.folder.path)

    def _files(self, load: str) -> Location:
        if not _LOAD_NAME.fullmatch(load):
            raise ValueError(
                f"a load's name may hold only letters, digits, '_', and later '.' and '-': {load!r}"
            )
        return self.folder / f"load-{load}"

    def _entry(self, load_no: int) -> Location:
        return self.folder / "_order" / str(load_no)


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting upserts and deletes.

    A load writes only changed rows, and reads select the latest version of each key. A full snapshot
    is written every `snapshot_every` loads, which bounds the number of loads a reader has to merge.
    Files are sorted by the `sort_by` column to enable data skipping for filters on it.
    """

    DELETED = "deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key_cols: Sequence[str],
        sort_by: str | None = None,
        snapshot_every: int = 16,
    ):
        data_schema = to_struct_type(schema)
        metadata_fields = [
            StructField(self.DELETED, BooleanType()),
            StructField("load_no", LongType()),
        ]
        self._log = AppendTable(
            spark, path, StructType([*data_schema.fields, *metadata_fields])
        )
        self._names = data_schema.names
        self._keys = list(key_cols)
        self._sort_by = sort_by
        self._snapshot_every = snapshot_every

    def is_new(self) -> bool:
        """Return True if no load has been applied yet."""
        return not any(self._log.recent_loads())

    def has(self, load: str) -> bool:
        """Return whether the named load has been applied."""
        return self._log.has(f"snapshot.{load}") or self._log.has(f"changes.{load}")

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, applying any filters before merging row versions.

        `matching` is a DataFrame to semi-join against on a subset of the key columns. `where` must be a
        monotonic predicate: once true for a key, it must be true for all later versions of that key.
        """
        loads = self._live_loads()
        versions = self._log.read(*loads)
        if where is not None:
            versions = versions.filter(where)
        if matching is not None:
            versions = join_totals(
                versions, matching.distinct(), matching.columns, "left_semi"
            )
        return (
            self._current(versions) if len(loads) > 1 else versions.select(self._names)
        )

    def apply(self, changes: DataFrame, load: str) -> bool:
        """Upsert one row per key, or delete the key where the optional `deleted` column is true.

        Return False without evaluating `changes` if the load was already applied.
        """
        if self.has(load):
            return False
        load_no = self._log.load_count()
        active_loads = self._live_loads()
        df = self._stamp(changes, load_no)
        if 0 < len(active_loads) < self._snapshot_every:
            return self._log.append(df, f"changes.{load}")
        if active_loads:
            df = self._stamp(
                self._current(self._log.read(*active_loads).union(df)), load_no
            )
        return self._log.append(df.filter(~F.col(self.DELETED)), f"snapshot.{load}")

    def _stamp(self, df: DataFrame, load_no: int) -> DataFrame:
        is_deleted = F.col(self.DELETED) if self.DELETED in df.columns else F.lit(False)
        with_metadata = df.withColumns(
            {self.DELETED: is_deleted, "load_no": F.lit(load_no)}
        )
        conformed = with_metadata.select(
            *(F.col(field.name).cast(field.dataType) for field in self._log.columns)
        )
        return (
            conformed.sortWithinPartitions(self._sort_by)
            if self._sort_by
            else conformed
        )

    def _live_loads(self) -> list[str]:
        """Return the names of the latest snapshot and all later loads, newest first."""
        active_loads = []
        for load in self._log.recent_loads():
            active_loads.append(load)
            if load.startswith("snapshot."):
                break
        return active_loads

    def _current(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("load_no"))
        )
        latest = versions.withColumn("age", version_rank).filter(F.col("age") == 1)
        return latest.filter(~F.col(self.DELETED)).select(self._names)
