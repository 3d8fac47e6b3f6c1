"""Queries that run individual steps of the KPI pipeline on a directory of tables, for inspecting their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.csv_text import header_names
from playtally.functions.text import join_names
from playtally.operators import (
    catalog,
    cleaning,
    columns,
    enrichment,
    entities,
    inbox,
    inference,
    items,
    kpis,
)
from playtally.operators.joins import lookup
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAY_KEY, PLAYS, SONGS, USERS
from playtally.sources.tables import open_tables


def check_stream_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each pending play file has exactly the expected columns, and list any missing or extra ones."""
    return inbox.validate_headers(open_tables(spark, folder).inbox().peek()).select(
        "object_key", "missing", "extras", "ok"
    )


def header_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count play files by their combination of missing and extra header columns."""
    header_diffs = inbox.diff_headers(
        open_tables(spark, folder).inbox().peek(), PLAYS.columns
    )
    mismatch_cols = [join_names(name).alias(name) for name in ("missing", "extras")]
    return header_diffs.groupBy(*mismatch_cols).agg(F.count("*").alias("files"))


def header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the header column names of each pending file, with their positions."""
    files = open_tables(spark, folder).inbox("").peek()
    names = files.select(
        "object_key",
        F.posexplode(F.expr(header_names("first_line"))).alias("index", "column_name"),
    )
    return names.select(
        "object_key", (F.col("index") + 1).alias("column_no"), "column_name"
    )


def required_column_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each required column is present in each pending play file. Extra columns are ignored."""
    play_inbox = open_tables(spark, folder).inbox()
    files = play_inbox.listing()
    return inbox.check_column_presence(
        files, play_inbox.parse(files).headers(), PLAYS.columns
    )


def triage_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each pending play file: `load`, or the reason it is excluded."""
    tables = open_tables(spark, folder)
    classified_files = inbox.classify_files(
        tables.inbox().peek(), inbox.archived_names(tables["archive_files"])
    )
    return classified_files.select("object_key", "file_name", "status")


def unprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending play files whose names are not in the archive."""
    tables = open_tables(spark, folder)
    new_files = inbox.filter_unprocessed_files(
        tables.inbox().listing(), inbox.archived_names(tables["archive_files"])
    )
    return new_files.select("object_key", "file_name", "modified_at")


def latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent play file in the inbox."""
    return inbox.get_latest_file(open_tables(spark, folder).inbox().listing()).select(
        "object_key", "modified_at"
    )


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List all inbox and archive files with folder, name, size and timestamp, flagging the latest per folder."""
    tables = open_tables(spark, folder)
    return inbox.build_manifest(tables.inbox("").listing(), tables["archive_files"])


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each pending CSV file, to expose schema drift between deliveries."""
    full_inbox = open_tables(spark, folder).inbox("")
    return inference.infer_file_column_types(
        full_inbox.parse(inbox.filter_csv_files(full_inbox.listing()))
    )


def complete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw user rows that have no missing values."""
    return cleaning.drop_incomplete_rows(open_tables(spark, folder)["raw_users"], USERS)


def typed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw catalog rows to the song schema without dropping any."""
    return cleaning.parse_rows(open_tables(spark, folder)["raw_songs"], SONGS)


def tagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Tag the raw user rows with their record type."""
    return columns.tag_record_type(
        open_tables(spark, folder)["raw_users"], USERS.record_type
    )


def stream_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows that have the play record type."""
    return columns.filter_record_type(
        open_tables(spark, folder)["play_history"], PLAYS.record_type
    )


def distinct_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return new plays deduplicated within each file, ignoring formatting differences."""
    return open_tables(spark, folder).new_plays().select("source_file", *PLAY_KEY)


def latest_user_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently loaded record for each updated user."""
    updates = cleaning.clean_users(
        open_tables(spark, folder)["user_updates"], per=["loaded_at"]
    )
    return deduplicate_by_key(updates, ["user_id"], "loaded_at DESC").select(
        *USERS.columns, "loaded_at"
    )


def first_song_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's title and genre from its earliest load."""
    tables = open_tables(spark, folder)
    earliest_tracks = catalog.get_earliest_tracks(
        catalog.song_loads(tables["raw_songs"], tables["song_updates"])
    )
    return earliest_tracks.select("track_id", "track_name", "track_genre")


def plays_with_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Left join plays to song artists, album and popularity, which are null for tracks missing from the catalog."""
    tables = open_tables(spark, folder)
    song_cols = ["artists", "album_name", "popularity"]
    return lookup(
        tables.plays(), tables.songs().select("track_id", *song_cols), "track_id"
    ).select(*PLAY_KEY, *song_cols)


def played_track_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre and title used to aggregate each played track, including placeholder values."""
    tables = open_tables(spark, folder)
    return enrichment.join_song_attributes(
        tables.plays().select("track_id").distinct(), tables.songs()
    )


def timed_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play with its day and the fixed play duration."""
    return enrichment.assign_play_duration(open_tables(spark, folder).plays())


def enrich_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored play with its day, genre, title and duration."""
    return open_tables(spark, folder).enriched_plays()


def daily_genre_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute play count, unique listeners, total listening time and time per listener for each day and genre."""
    return kpis.compute_listening_metrics(enrich_plays(spark, folder))


def listen_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play count per day and genre."""
    return daily_genre_metrics(spark, folder).select(*kpis.GENRE_DAY, "listen_count")


def unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct listener count per day and genre."""
    return daily_genre_metrics(spark, folder).select(
        *kpis.GENRE_DAY, "unique_listeners"
    )


def total_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total listening time per day and genre."""
    return daily_genre_metrics(spark, folder).select(
        *kpis.GENRE_DAY, "total_listening_time_ms"
    )


def avg_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average listening time per distinct listener for each day and genre."""
    return daily_genre_metrics(spark, folder).select(
        *kpis.GENRE_DAY, "avg_listening_time_ms"
    )


def listeners_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return unique listeners and total listening time. Both come from one aggregation, so no join is needed."""
    return daily_genre_metrics(spark, folder).select(
        *kpis.GENRE_DAY, "unique_listeners", "total_listening_time_ms"
    )


def song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play count per day, genre and title."""
    tables = open_tables(spark, folder)
    return kpis.count_plays_by_song(tables.plays(), tables.songs())


def genre_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily play counts used to rank genres."""
    tables = open_tables(spark, folder)
    return kpis.count_plays_by_genre(tables.plays(), tables.songs())


def ranked_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank titles within each day and genre."""
    return kpis.rank_songs(song_play_counts(spark, folder))


def ranked_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres within each day."""
    return kpis.rank_genres(genre_play_counts(spark, folder))


def top_3_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most played titles per day and genre."""
    return kpis.get_top_songs(song_play_counts(spark, folder))


def top_5_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most played genres per day."""
    return kpis.get_top_genres(genre_play_counts(spark, folder))


def stacked_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Union the six KPI tables, keeping the average at full precision."""
    tables = open_tables(spark, folder)
    return items.union_kpis(kpis.compute_daily_kpis(tables.plays(), tables.songs()))


def kpi_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six KPIs in serving format, without their keys. Nothing is published."""
    tables = open_tables(spark, folder)
    return items.build_kpi_items(tables.plays(), tables.songs()).drop("uuid")


def dimension_items(spark: SparkSession, folder: str) -> DataFrame:
    """Union songs and users as keyed entities."""
    tables = open_tables(spark, folder)
    return entities.build_dimension_entities(tables.songs(), tables.users())
