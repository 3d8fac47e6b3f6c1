"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from playtally import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or f"file://{_get_local_temp_folder().name}")
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Paths created within a `scratch_scope` are deleted when it exits."""
    return storage.join(
        _scope_folder.get() or get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, unless it is already materialized.

    This truncates the lineage and lets Spark plan downstream steps from the actual size instead of an estimate.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a new folder that is deleted on exit.

    Recurring jobs run inside a scope so that the shared folder does not grow with every run.
    """
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="playtally-", ignore_cleanup_errors=True)
