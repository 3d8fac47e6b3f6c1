"""Helpers for reading a folder as a stream and processing its micro-batches."""

from collections.abc import Callable
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playtally import storage
from playtally.functions.dates import SECONDS_PER_DAY, time_bucket
from playtally.scratch import scratch_scope
from playtally.sources.keyed_table import KeyedTable

# Maximum number of date ranges used to cover a batch's days. Ranges are split at the largest gaps without plays.
MAX_DATE_RANGES_PER_BATCH = 8


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, oldest first and regardless of age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under `path` as a stream with an explicit schema."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch. A restart may replay the last batch.

    If `every` is a trigger interval such as `10 minutes`, the query keeps running. Otherwise it stops after
    processing all available data.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    upsert_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that performs exactly one upsert into `table` per micro-batch.

    Batch IDs and table versions advance together, so a replayed batch is skipped if its version already
    exists. The checkpoint is stored in the table's folder, and this stream must be the table's only writer.
    """

    def upsert_once(batch: DataFrame, batch_id: int) -> None:
        next_version = table.next_version()
        if next_version == batch_id:
            upsert_batch(batch, batch_id)
        elif next_version != batch_id + 1:
            raise RuntimeError(
                f"{table.path} has had {next_version} upserts, but its stream is at batch {batch_id}"
            )

    return start_foreach_batch(
        stream, storage.join(table.path, "_checkpoint"), upsert_once, every
    )


def build_batch_date_filter(
    batch: DataFrame, start_column: str, end_column: str, margin_seconds: int = 0
) -> Column:
    """Build a predicate matching every interval within `margin_seconds` of a day on which a batch row starts.

    The predicate is pushed down to the Parquet scan, so a batch reads the stored rows for its own days rather
    than the full history. A few outlier timestamps get their own date ranges instead of widening a single range.
    """
    days = sorted(
        batch.agg(F.collect_set(time_bucket(start_column, SECONDS_PER_DAY))).first()[0]
    )
    if not days:
        return F.lit(False)
    largest_gaps = nlargest(
        MAX_DATE_RANGES_PER_BATCH - 1,
        pairwise(days),
        key=lambda pair: pair[1] - pair[0],
    )
    bounds = sorted([days[0], *(day for gap in largest_gaps for day in gap), days[-1]])
    range_predicates = [
        f"{end_column} >= timestamp_seconds({first_day * SECONDS_PER_DAY - margin_seconds}) "
        f"AND {start_column} <= timestamp_seconds({(last_day + 1) * SECONDS_PER_DAY + margin_seconds})"
        for first_day, last_day in batched(bounds, 2)
    ]
    return F.expr(" OR ".join(range_predicates))
