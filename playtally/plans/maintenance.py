"""Store maintenance: compaction, quarantine, catalog loads and deduplicated imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.errors import InputError
from playtally.functions.dates import event_day
from playtally.operators.catalog import build_change_history
from playtally.operators.cleaning import clean_songs, get_rejected_plays
from playtally.operators.columns import filter_record_type
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAY_KEY, PLAYS
from playtally.sources.parquet import (
    append_if_absent,
    read_table,
    write_by_day,
    write_snapshot,
)
from playtally.sources.play_store import PlayStore


def compact_plays(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact a Parquet play directory into a few files per day, keeping all rows and columns, and return the copy.

    The source is not modified, so readers can be switched over once the copy is verified.
    """
    outer_path, inner_path = sorted(
        storage.qualify_path(spark, path) + "/" for path in (source, target)
    )
    if inner_path.startswith(outer_path):
        raise InputError(
            f"The compacted copy {target} must lie apart from its source {source}"
        )
    plays = (
        spark.read.option("mergeSchema", True)
        .parquet(source)
        .withColumn("day", event_day("listen_time"))
    )
    write_by_day(
        plays,
        target,
        replace=True,
        above=["origin"] if "origin" in plays.columns else [],
    )
    return read_table(spark, target, plays.schema)


def quarantine_plays(raw_plays: DataFrame, path: str) -> DataFrame:
    """Append the raw rows rejected by cleaning to the quarantine table at `path`, and return the full table."""
    return append_if_absent(
        get_rejected_plays(raw_plays), path, ["source_file", *PLAYS.columns]
    )


def import_distinct_plays(store: PlayStore, history: DataFrame) -> None:
    """Deduplicate and import historical plays, keeping the row whose `source_file` sorts first for each play."""
    plays = filter_record_type(history, PLAYS.record_type).repartitionByRange(
        "listen_time", "user_id", "track_id"
    )
    store.import_history(
        deduplicate_by_key(plays, PLAY_KEY, "source_file"), in_time_ranges=True
    )


def append_song_loads(raw_songs: DataFrame, path: str) -> DataFrame:
    """Clean each load in `raw_songs` independently, append it to the song store and return the full store.

    Loads are identified by `loaded_at`; rows without it belong to the initial load.
    """
    if "loaded_at" not in raw_songs.columns:
        raw_songs = raw_songs.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return append_if_absent(
        clean_songs(raw_songs, per=["loaded_at"]), path, ["track_id", "loaded_at"]
    )


def write_song_history(song_loads: DataFrame, path: str) -> DataFrame:
    """Rebuild the title and genre change history from the cleaned `song_loads`, overwriting the table at `path`."""
    return write_snapshot(build_change_history(song_loads), path)
