"""Parquet folders bucketed by a key, so that joins and window functions on that key avoid a shuffle.

Spark supports bucketing only through its catalog, so each folder is registered for the duration of one call.
The table is external, so dropping it does not delete any files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key: Sequence[str],
    num_buckets: int,
) -> None:
    """Write to `path`, bucketed and sorted by `key`. Input partitioned the same way produces one file per bucket."""
    with _temporary_table_name(spark) as name:
        writer.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(
            name, "parquet", path=path, compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, pattern: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read all folders matching a glob as one table. They must have been written with this key and bucket count."""
    with _temporary_table_name(spark) as name:
        clauses = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets:d} BUCKETS OPTIONS (recursiveFileLookup true)"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {clauses} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"playtally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
