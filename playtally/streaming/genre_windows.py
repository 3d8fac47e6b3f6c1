"""Streaming play counts per genre over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import time_bucket
from playtally.operators.enrichment import (
    PLAY_DURATION_MS,
    select_plays_with_day,
    track_counts,
)
from playtally.scratch import materialize
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.song_store import read_song_labels
from playtally.streaming.micro_batches import (
    build_batch_date_filter,
    start_upsert_stream,
)

WINDOW_SECONDS = 3_600
SLIDE_SECONDS = 600

KEY = ["window_start", "track_genre"]
SCHEMA = (
    "window_start timestamp, window_end timestamp, track_genre string, "
    "listen_count bigint, total_listening_time_ms bigint"
)


def genre_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_genre_window_stream`."""
    return KeyedTable(spark, path, SCHEMA, KEY, order="window_start")


def count_plays_by_genre_window(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per window and genre.

    Plays are pre-aggregated per slide interval, so only the counts are replicated across overlapping windows.
    """
    slide_start = F.timestamp_seconds(
        time_bucket("listen_time", SLIDE_SECONDS) * SLIDE_SECONDS
    ).alias("slide_start")
    window = F.window(
        "slide_start", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        track_counts(plays, songs, slide_start)
        .groupBy("slide_start", "track_genre")
        .agg(F.sum("plays").alias("plays"))
        .groupBy(window, "track_genre")
        .agg(F.sum("plays").alias("listen_count"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def start_genre_window_stream(
    plays: DataFrame, songs_path: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch of processed plays to the window counts, regardless of how old the windows are."""
    spark = plays.sparkSession
    table = genre_window_table(spark, path)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        new_counts = materialize(
            count_plays_by_genre_window(
                select_plays_with_day(batch), read_song_labels(spark, songs_path)
            )
        )
        existing_counts = table.find(
            new_counts.select(*KEY),
            build_batch_date_filter(new_counts, "window_start", "window_start"),
        )
        table.upsert(
            new_counts.unionByName(existing_counts.select(*new_counts.columns))
            .groupBy(*KEY, "window_end")
            .agg(F.sum("listen_count").alias("listen_count"))
            .withColumn(
                "total_listening_time_ms", F.col("listen_count") * PLAY_DURATION_MS
            )
        )

    return start_upsert_stream(plays, table, upsert_batch, every)
