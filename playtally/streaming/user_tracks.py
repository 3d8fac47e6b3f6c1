"""Streaming aggregation of first play, latest play and play count per user and track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally import storage
from playtally.operators.cleaning import clean_plays
from playtally.scratch import materialize
from playtally.session import get_shuffle_partitions
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.play_store import PlayStore
from playtally.streaming.micro_batches import start_upsert_stream

SCHEMA = "uuid string, user_id int, track_id string, first_listen timestamp, last_listen timestamp, plays bigint"


def user_track_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_user_track_stream`. A new table has one bucket per shuffle partition."""
    return KeyedTable(
        spark, path, SCHEMA, ["uuid"], buckets=get_shuffle_partitions(spark)
    )


def start_user_track_stream(
    raw_plays: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the user-track aggregates affected by each micro-batch of raw plays.

    Plays are deduplicated across files and batches. To detect duplicates, previously seen plays are
    stored by day next to the table, each labelled with the batch in which it first arrived.
    """
    table = user_track_table(raw_plays.sparkSession, path)
    seen_plays = PlayStore(raw_plays.sparkSession, storage.join(path, "seen_plays"))
    group_keys = ["uuid", "user_id", "track_id"]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        days = seen_plays.add(
            clean_plays(batch.withColumn("source_file", F.lit(batch_label))),
            once_across_files=True,
        )
        batch_aggregates = materialize(
            seen_plays.delivered(days)
            .filter(F.col("source_file") == batch_label)
            .groupBy(*group_keys)
            .agg(
                F.min("listen_time").alias("first_listen"),
                F.max("listen_time").alias("last_listen"),
                F.count("*").alias("plays"),
            )
        )
        table.upsert(
            batch_aggregates.unionByName(table.find(batch_aggregates.select("uuid")))
            .groupBy(*group_keys)
            .agg(
                F.min("first_listen").alias("first_listen"),
                F.max("last_listen").alias("last_listen"),
                F.sum("plays").alias("plays"),
            )
        )

    return start_upsert_stream(raw_plays, table, upsert_batch, every)
