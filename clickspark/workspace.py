"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickspark.session import is_single_machine
from clickspark.sources.files import Location, ScratchFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "CLICKSPARK_SCRATCH_DIR"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's checkpoint directory, which is accessible to every executor.

    If it is unset on a single machine, fall back to `$CLICKSPARK_SCRATCH_DIR`, then the warehouse directory.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        path = os.environ.get(SCRATCH_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create an empty scratch folder inside the shared folder."""
    return get_shared_folder(spark).new_scratch_folder(f"clickspark-{label}")


def create_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Create a scratch folder for a job and return one output path in it per name."""
    folder = create_scratch_folder(spark, "job")
    return [(folder / name).path for name in names]


def materialize(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once and return the result with truncated lineage, optionally in another session.

    The result is written as Parquet, so downstream steps benefit from column pruning and the planner
    chooses join strategies from the actual size instead of an estimate. The step's shuffle files are no
    longer needed and are deleted immediately. The table is retained until `release_materialized` is
    called or the application ends.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.mode("append").parquet(folder.path)
    materialized_df = (read_in or spark).read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, read_in: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, read_in), observation.get


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value within a `with` block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
