"""Storage for processed songs, written by the cleaning job and read by the KPI jobs."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.errors import InputError
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import SONG_LABEL_COLUMNS, SONGS
from playtally.scratch import materialize
from playtally.sources.parquet import write_snapshot

# Holds a digest of the latest snapshot's file names, so readers can detect later appends.
_SNAPSHOT_MARKER = "_snapshot"


def replace_songs(songs: DataFrame, path: str) -> DataFrame:
    """Overwrite the store with cleaned songs (one row per track) and return the stored snapshot."""
    snapshot = write_snapshot(songs, path)
    storage.write_marker(
        songs.sparkSession, storage.join(path, _SNAPSHOT_MARKER), _file_digest(snapshot)
    )
    return snapshot


def read_song_labels(spark: SparkSession, path: str) -> DataFrame:
    """Return the title and lowercase genre of each stored track.

    If loads were appended, keep the earliest record per track so that joins never duplicate plays.
    An unmodified snapshot needs no deduplication and is read without a shuffle.
    """
    songs = spark.read.schema(f"{SONGS.schema}, loaded_at timestamp").parquet(path)
    if not songs.inputFiles():
        raise InputError(f"{path} holds no songs; they may be being replaced")
    if storage.read_marker(spark, storage.join(path, _SNAPSHOT_MARKER)) == _file_digest(
        songs
    ):
        return songs.select(*SONG_LABEL_COLUMNS)
    records = songs.select(
        *SONG_LABEL_COLUMNS, "loaded_at", "_metadata.file_path", "_metadata.row_index"
    )
    deduplicated = deduplicate_by_key(
        records, ["track_id"], "loaded_at NULLS FIRST, file_path, row_index"
    )
    return materialize(
        deduplicated.select(*SONG_LABEL_COLUMNS).withColumn(
            "track_genre", F.lower("track_genre")
        )
    )


def _file_digest(df: DataFrame) -> str:
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    return hashlib.sha256("\n".join(file_names).encode()).hexdigest()
