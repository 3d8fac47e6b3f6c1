"""Readers and writers for plain, append-only and day-partitioned Parquet tables."""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import storage
from playtally.operators.joins import null_safe_anti_join

# Below this average row count per file, it is worth shuffling by day to avoid small files.
MIN_ROWS_PER_FILE = 10_000


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if storage.exists(spark, path)
        else empty_table(spark, schema)
    )


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, and return the stored table."""
    storage.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that appends `df` without committing leftover output from earlier attempts.

    Appends normally share a staging directory, so a retry would also commit task output left by a killed
    application and duplicate those rows. A unique attempt ID prevents this.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def create_partition_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites only the partitions present in `df`."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def append_if_absent(df: DataFrame, path: str, key_columns: Sequence[str]) -> DataFrame:
    """Append rows whose key is not already in the table, making retries idempotent. Return the full table."""
    spark = df.sparkSession
    create_append_writer(
        null_safe_anti_join(df, read_table(spark, path, df.schema), key_columns)
    ).parquet(path)
    return read_table(spark, path, df.schema)


def write_by_day(
    plays: DataFrame,
    path: str,
    *,
    replace: bool = False,
    above: Sequence[str] = (),
    in_time_ranges: bool = False,
) -> None:
    """Append `plays` partitioned by the `above` columns and then `day`. With `replace`, overwrite the affected partitions.

    Rebalancing writes one file for a low-volume day and splits a high-volume day across tasks according to its size.
    Set `in_time_ranges` to skip this shuffle when the input is already range-partitioned by time, and so balanced.
    Rows are sorted by `source_file`, if present, so that readers can skip data from other source files.
    """
    partition_columns = [*above, "day"]
    sort_columns = (
        [*partition_columns, "source_file"]
        if "source_file" in plays.columns
        else partition_columns
    )
    balanced = (
        plays if in_time_ranges else plays.hint("rebalance", "day")
    ).sortWithinPartitions(*sort_columns)
    writer = (
        create_partition_overwrite_writer(balanced)
        if replace
        else create_append_writer(balanced)
    )
    writer.partitionBy(*partition_columns).parquet(path, compression="zstd")


def can_write_days_without_shuffle(df: DataFrame) -> bool:
    """Return whether `df` averages enough rows per Spark partition and day to avoid small files without a shuffle."""
    rows_per_file = df.groupBy(F.spark_partition_id(), "day").count()
    return (rows_per_file.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


def clear_days(
    spark: SparkSession, path: str, schema: str, days: Collection[str]
) -> None:
    """Truncate the existing day partitions for the given ISO dates."""
    for partition_path in storage.find_existing_paths(
        spark, path, [f"day={day}" for day in days]
    ):
        write_snapshot(empty_table(spark, schema).drop("day"), partition_path)


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct `day` values as sorted ISO dates."""
    return sorted(df.agg(F.collect_set("day").cast("array<string>")).first()[0])


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return a table's day partitions as sorted ISO dates."""
    return sorted(
        name.removeprefix("day=")
        for name in storage.list_child_names(spark, path)
        if name.startswith("day=")
    )


def read_days(
    spark: SparkSession, path: str, schema: str, days: Collection[str] | None
) -> DataFrame:
    """Read the partitions for the given ISO dates, or all if `days` is None. Files in other partitions are not listed."""
    if days is None:
        return read_table(spark, path, schema)
    partition_paths = storage.find_existing_paths(
        spark, path, [f"day={day}" for day in sorted(days)]
    )
    if not partition_paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
