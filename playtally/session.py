"""Spark session setup and utilities. The library works with any session, not only the one built here."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Minimum shuffle partition size under adaptive query execution (AQE).
MIN_PARTITION_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The session's `spark.sql.files.maxPartitionBytes`: how much of a file one task reads."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses to plan joins with `df`, derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, pieces: int = 1) -> bool:
    """Whether `rows`, or each of so many equal pieces, is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df)
        <= pieces * _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance `df` before expensive per-row work if its scan may not use all cores.

    A table that fits in one input partition may be a single file or row group. Larger tables are returned unchanged.
    """
    should_rebalance = (
        2 * MIN_PARTITION_BYTES
        < estimate_size_bytes(df)
        <= get_max_partition_bytes(df.sparkSession)
    )
    return df.hint("rebalance") if should_rebalance else df


def sort_for_shuffle_compression(df: DataFrame, key: Column | str) -> DataFrame:
    """Sort each partition by a wide `key` so that repeated values compress well when shuffling on that key.

    The no-op explode is needed because the optimizer removes a sort below a join or shuffle unless a
    generator separates them.
    """
    return (
        df.sortWithinPartitions(key)
        .selectExpr("*", "explode(array(0)) AS _once")
        .drop("_once")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. Any failure is raised after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM `SQLConf`, which parses sizes such as `10m` into bytes."""
    return spark._jsparkSession.sessionState().conf()
