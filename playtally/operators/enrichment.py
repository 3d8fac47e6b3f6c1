"""Enrich stored plays with day, genre, title and duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import event_day
from playtally.operators.columns import filter_record_type
from playtally.operators.joins import lookup
from playtally.schemas import PLAY_KEY, PLAYS, SONG_LABEL_COLUMNS
from playtally.session import fits_broadcast, sort_for_shuffle_compression

# Defaults for values missing from the catalogue. The KPIs use this duration for every play.
UNKNOWN_GENRE = "unknown"
UNKNOWN_TITLE = "unknown_song"
PLAY_DURATION_MS = 180_000


def select_plays_with_day(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the user, track, time and `day` of stored play records, plus `passthrough_columns`."""
    plays = filter_record_type(records, PLAYS.record_type)
    return plays.select(
        *PLAY_KEY, event_day("listen_time").alias("day"), *passthrough_columns
    )


def fill_unknowns(rows: DataFrame) -> DataFrame:
    """Fill null genres and titles with placeholders so that those plays are still counted."""
    return rows.fillna({"track_genre": UNKNOWN_GENRE, "track_name": UNKNOWN_TITLE})


def join_song_attributes(
    rows: DataFrame, songs: DataFrame, *attributes: str, **skew_options
) -> DataFrame:
    """Add the genre, title and any extra song `attributes` to each row. `songs` must have one row per track.

    `skew_options` are passed to `lookup` for hot key detection.
    """
    labels = songs.select(*SONG_LABEL_COLUMNS, *attributes)
    if not fits_broadcast(labels):
        rows, skew_options = (
            sort_for_shuffle_compression(rows, "track_id"),
            {"skewed_like": rows} | skew_options,
        )
    return fill_unknowns(lookup(rows, labels, "track_id", **skew_options))


def count_plays_by_track(plays: DataFrame, period: Column | str = "day") -> DataFrame:
    """Count `plays` per period and track."""
    return plays.groupBy(period, "track_id").agg(F.count("*").alias("plays"))


def track_counts(
    plays: DataFrame, songs: DataFrame, period: Column | str, *attributes: str
) -> DataFrame:
    """Return partial `plays` counts by period and track, with song `attributes`. The caller must sum them.

    A small catalogue is broadcast and each play gets a count of 1. A large one requires a shuffle join, so
    plays are pre-aggregated to one row per period and track to avoid skew from popular tracks.
    """
    labels = songs.select(*SONG_LABEL_COLUMNS, *attributes)
    if fits_broadcast(labels):
        counts = plays.select(
            period, "track_id", F.lit(1).cast("bigint").alias("plays")
        )
        labels = F.broadcast(labels)
    else:
        counts = count_plays_by_track(plays, period)
    return fill_unknowns(counts.join(labels, "track_id", "left"))


def assign_play_duration(
    plays: DataFrame, duration_ms: int = PLAY_DURATION_MS
) -> DataFrame:
    """Set a constant `duration_ms` on every play."""
    return plays.withColumn("duration_ms", F.lit(duration_ms).cast("bigint"))


def enrich_plays(plays: DataFrame, songs: DataFrame, **skew_options) -> DataFrame:
    """Add the genre, title and fixed duration to dated plays, without dropping or duplicating rows."""
    return assign_play_duration(
        join_song_attributes(plays, songs, **skew_options).select(
            *plays.columns, "track_genre", "track_name"
        )
    )


def enrich_with_catalog_durations(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Enrich plays as `enrich_plays` does, but use each song's catalogue duration."""
    return with_duration_fallback(join_song_attributes(plays, songs, "duration_ms"))


def with_duration_fallback(rows: DataFrame) -> DataFrame:
    """Replace a null or non-positive `duration_ms` with the default, flagging those rows in `is_fallback`."""
    catalog_duration = F.when(F.col("duration_ms") > 0, F.col("duration_ms"))
    duration = F.coalesce(catalog_duration, F.lit(PLAY_DURATION_MS)).cast("bigint")
    return rows.withColumns(
        {"is_fallback": catalog_duration.isNull(), "duration_ms": duration}
    )
