"""Snapshots and change history of the song catalogue across loads.

`loads` holds cleaned songs with a `loaded_at` timestamp, which is null for the initial load. A track occurs
at most once per load, so the size of its window partition is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_songs
from playtally.operators.joins import lookup
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import SONG_LABEL_COLUMNS


def song_loads(raw_songs: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Union the initial catalogue with its updates, cleaning each load independently."""
    return clean_songs(
        raw_updates.unionByName(raw_songs, allowMissingColumns=True), per=["loaded_at"]
    )


def get_earliest_tracks(loads: DataFrame) -> DataFrame:
    """Return the earliest record for each track, with the number of loads containing it in `stored_copies`."""
    with_counts = loads.withColumn(
        "stored_copies", F.count("*").over(Window.partitionBy("track_id"))
    )
    return deduplicate_by_key(with_counts, ["track_id"], "loaded_at NULLS FIRST")


def get_latest_tracks(loads: DataFrame) -> DataFrame:
    """Return the latest record for each track."""
    return deduplicate_by_key(loads, ["track_id"], "loaded_at DESC NULLS LAST")


def build_change_history(loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's title and genre, with version numbers and validity periods."""
    track_window = Window.partitionBy("track_id").orderBy(
        F.asc_nulls_first("loaded_at")
    )
    labels = F.struct("track_name", "track_genre")
    return (
        loads.withColumn(
            "unchanged", labels.eqNullSafe(F.lag(labels).over(track_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "track_id",
            F.row_number().over(track_window).alias("version"),
            "track_name",
            "track_genre",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(track_window).alias("valid_to"),
        )
    )


def join_history_as_of(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Add each play's title and genre as of its `listen_time`, using the output of `build_change_history`.

    Versions are collected into one row per track to avoid join fan-out. Title and genre are null for plays
    that predate the track's first version.
    """
    version = F.struct("valid_from", "valid_to", "track_name", "track_genre")
    versions = history.groupBy("track_id").agg(
        F.collect_list(version).alias("versions")
    )
    is_current = (
        "(listen_time < each.valid_from OR listen_time >= each.valid_to) IS NOT TRUE"
    )
    return (
        lookup(plays, versions, "track_id")
        .withColumn(
            "version", F.expr(f"get(filter(versions, each -> {is_current}), 0)")
        )
        .select(*plays.columns, "version.track_name", "version.track_genre")
    )


def find_changed_tracks(old_songs: DataFrame, new_songs: DataFrame) -> DataFrame:
    """Return the `track_id` of every track that was added or removed, or whose title or genre changed."""
    combined = old_songs.select(*SONG_LABEL_COLUMNS).unionByName(
        new_songs.select(*SONG_LABEL_COLUMNS)
    )
    return (
        combined.groupBy(*SONG_LABEL_COLUMNS)
        .count()
        .filter(F.col("count") == 1)
        .select("track_id")
        .distinct()
    )
