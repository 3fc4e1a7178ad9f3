"""The Spark session settings that the library depends on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correctness, so these are always applied.
REQUIRED_SETTINGS = {
    # Dates, hourly partitions and record timestamp strings are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Use the last value of a duplicate JSON key instead of rejecting the whole request.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory usage, so user-configured values take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and duplicate events compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Lake files are small: file count dominates write time, and each task should read many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "1m",
    # Validating a wide schema can generate a method that is too large for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An Arrow batch of 10,000 long strings would use gigabytes of Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # State for exact distinct counts outgrows the heap; RocksDB stores it on disk and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These affect all file writes or are static configs, so only `build_session` applies them.
NEW_SESSION_SETTINGS = {
    # Unlike the default type, this one has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Together, the pipeline stages generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks on this machine."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Every reader in `clickspark.sources` calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in {
        **PREFERRED_SETTINGS,
        "spark.sql.shuffle.partitions": _shuffle_partitions(spark),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "clickspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def _shuffle_partitions(spark: SparkSession) -> int:
    """Scale shuffle partitions by cores. The default 200 underuses large clusters and creates too many local state stores."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(200, 3 * cores)
