"""Batch jobs that run on a folder of input tables. Each writes to a new directory and returns the stored results."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import catalog, cleaning
from playtally.operators.enrichment import select_plays_with_day, join_song_attributes
from playtally.operators.items import explode_item_attributes, build_kpi_items
from playtally.operators.kpis import GENRE_DAY, TOP_GENRES, TOP_SONGS
from playtally.plans import entities, ingest, maintenance, publish, validate
from playtally.schemas import DATASETS, PLAYS, SONGS
from playtally.scratch import materialize, new_scratch_path
from playtally.session import run_concurrently
from playtally.sources.csv import read_written_csv
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import write_snapshot
from playtally.sources.play_store import PlayStore, to_cleaned_schema
from playtally.sources.serving_table import ServingTable, export_items
from playtally.sources.song_store import read_song_labels, replace_songs
from playtally.sources.tables import Tables, open_tables

# Three typical analyst lookups, as keyword arguments for `ServingTable.lookup`.
LOOKUPS = {
    "one_day": {"first_day": dt.date(2024, 6, 25), "last_day": dt.date(2024, 6, 25)},
    "genre_series": {
        "kpi_types": ["listen_count", "unique_listeners"],
        "genre": "rock",
        "first_day": dt.date(2024, 6, 1),
        "last_day": dt.date(2024, 6, 30),
    },
    "week_charts": {
        "kpi_types": [TOP_SONGS, TOP_GENRES],
        "first_day": dt.date(2024, 6, 24),
        "last_day": dt.date(2024, 6, 30),
    },
}


def validate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Validate plays, songs and users, write them as CSV, and return each valid row as pipe-delimited text."""
    tables = open_tables(spark, folder)
    lake = LakeLayout(new_scratch_path(spark, "validation"))
    validate.run_validation(
        spark,
        {ds: tables.path(f"raw_{ds.name}") for ds in DATASETS},
        lake.validated_root,
    )
    row_text_dfs = [
        read_written_csv(spark, lake.validated(ds)).select(
            F.lit(ds.name).alias("dataset"),
            F.concat_ws("|", *ds.columns).alias("row_text"),
        )
        for ds in DATASETS
    ]
    return reduce(DataFrame.unionByName, row_text_dfs)


def clean_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw plays and write them to a play store."""
    store = PlayStore(spark, new_scratch_path(spark, "plays"))
    store.add(open_tables(spark, folder).new_plays())
    return to_cleaned_schema(store.delivered())


def clean_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw catalogue and write one row per track."""
    return replace_songs(
        open_tables(spark, folder).songs(), new_scratch_path(spark, "songs")
    )


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw accounts and write one row per user."""
    return write_snapshot(
        open_tables(spark, folder).users(), new_scratch_path(spark, "users")
    )


def daily_kpi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six daily genre KPIs from the play history and publish them to a keyed serving table."""
    return _publish_history(
        open_tables(spark, folder), LakeLayout(new_scratch_path(spark, "kpis"))
    ).read()


def lookup_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Run typical lookups by day, genre and KPI type against the serving table."""
    serving = _publish_history(
        open_tables(spark, folder), LakeLayout(new_scratch_path(spark, "kpis"))
    )
    results = [
        serving.lookup(**filters).select(F.lit(name).alias("request"), "*")
        for name, filters in LOOKUPS.items()
    ]
    return reduce(DataFrame.unionByName, results).drop("uuid")


def encode_kpi_items(spark: SparkSession, folder: str) -> DataFrame:
    """Export the KPIs as type-tagged JSON items and return one row per non-key attribute written."""
    tables = open_tables(spark, folder)
    exported = export_items(
        build_kpi_items(tables.plays(), tables.songs()),
        new_scratch_path(spark, "items"),
    )
    return explode_item_attributes(exported).filter(F.col("attribute") != "uuid")


def incremental_kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish historical KPIs, merge in new and late-arriving plays, and return the items that changed."""
    tables = open_tables(spark, folder)
    lake = LakeLayout(new_scratch_path(spark, "refresh"))
    store = PlayStore(spark, lake.processed(PLAYS))
    _, serving = run_concurrently(
        spark,
        lambda: store.import_history(tables["play_history"]),
        lambda: _publish_history(tables, lake),
    )
    return publish.merge_batch(
        serving,
        store,
        read_song_labels(spark, lake.processed(SONGS)),
        tables.new_plays(),
    )


def catalog_change_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Publish historical KPIs, restate them with the updated catalogue, and return the genre metrics that changed."""
    tables = open_tables(spark, folder)
    serving = ServingTable(spark, new_scratch_path(spark, "kpis"))
    loads = materialize(catalog.song_loads(tables["raw_songs"], tables["song_updates"]))
    initial_load = loads.filter(F.col("loaded_at").isNull())
    publish.publish(serving, tables.plays(), initial_load)
    return publish.restate_kpis(
        serving, tables.plays(), initial_load, catalog.get_latest_tracks(loads)
    )


def ingest_latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the latest pending play file, then clean and store it unless it was already ingested."""
    tables = open_tables(spark, folder)
    store = PlayStore(spark, new_scratch_path(spark, "plays"))
    return ingest.ingest_latest(tables.inbox(), tables["archive_files"], store).drop(
        "missing", "extras"
    )


def load_dimension_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Load songs and users into the entity table, then upsert their updates."""
    tables = open_tables(spark, folder)
    table = entities.open_entity_table(spark, new_scratch_path(spark, "entities"))
    entities.load_dimensions(table, tables.songs(), tables.users())
    entities.load_dimensions(table, *_clean_dimension_updates(tables))
    song_columns = ["track_name", "track_genre", "popularity"]
    user_columns = ["user_name", "user_age", "user_country", "created_at"]
    return table.read().select(
        "uuid", "record_type", *song_columns, *user_columns, "loaded_at"
    )


def load_stream_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Load the play history into the entity table, then upsert new plays, keeping one item per user and track."""
    tables = open_tables(spark, folder)
    table = entities.open_entity_table(spark, new_scratch_path(spark, "entities"))
    entities.load_plays(table, tables["play_history"])
    entities.load_plays(table, tables.new_plays())
    return table.read().select(
        "uuid", "user_id", "track_id", "listen_time", "record_type"
    )


def load_all_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Load songs, users and plays into a single entity table, then upsert the updates for each."""
    tables = open_tables(spark, folder)
    table = entities.open_entity_table(spark, new_scratch_path(spark, "entities"))
    entities.load_plays(table, tables["play_history"])
    entities.load_dimensions(table, tables.songs(), tables.users())
    entities.load_dimensions(table, *_clean_dimension_updates(tables))
    entities.load_plays(table, tables.new_plays())
    return table.read().select(
        "uuid",
        "record_type",
        "user_id",
        "track_id",
        "track_name",
        "user_name",
        "listen_time",
    )


def compact_play_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the play history into a few files per day and summarise the copy by day and source file."""
    source_path = open_tables(spark, folder).path("play_history")
    compacted = maintenance.compact_plays(
        spark, source_path, new_scratch_path(spark, "plays")
    )
    return compacted.groupBy("day", "source_file").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("record_type") == PLAYS.record_type).alias("stream_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("track_id").alias("tracks"),
        F.min("listen_time").alias("first_listen"),
        F.max("listen_time").alias("last_listen"),
    )


def merge_plays_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new plays into a store deduplicated across source files, and recompute the daily genre counts."""
    tables = open_tables(spark, folder)
    store = PlayStore(spark, new_scratch_path(spark, "plays"))
    maintenance.import_distinct_plays(store, tables["play_history"])
    store.add(tables.new_plays(), once_across_files=True)
    return (
        join_song_attributes(
            select_plays_with_day(store.read(), "origin"), tables.songs()
        )
        .groupBy(*GENRE_DAY)
        .agg(
            F.count("*").alias("listen_count"),
            F.count_if(F.col("origin") == "delivered").alias("new_plays"),
            F.count_distinct("user_id").alias("unique_listeners"),
        )
    )


def quarantine_bad_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw plays that fail cleaning, with rejection reasons, so that upstream producers can fix them."""
    return maintenance.quarantine_plays(
        open_tables(spark, folder)["raw_streams"], new_scratch_path(spark, "quarantine")
    )


def append_song_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Append every catalogue load to one song store and return the earliest record for each track."""
    tables = open_tables(spark, folder)
    path = new_scratch_path(spark, "songs")
    maintenance.append_song_loads(tables["raw_songs"], path)
    earliest = catalog.get_earliest_tracks(
        maintenance.append_song_loads(tables["song_updates"], path)
    )
    return earliest.select(
        "track_id",
        "track_name",
        "track_genre",
        "duration_ms",
        "loaded_at",
        "stored_copies",
    )


def song_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of each track's title and genre, with validity periods (SCD Type 2)."""
    tables = open_tables(spark, folder)
    loads = catalog.song_loads(tables["raw_songs"], tables["song_updates"])
    return maintenance.write_song_history(
        loads, new_scratch_path(spark, "song-history")
    )


def _publish_history(tables: Tables, lake: LakeLayout) -> ServingTable:
    replace_songs(tables.songs(), lake.processed(SONGS))
    return publish.run_kpi_job(
        tables.spark, tables.path("play_history"), lake.processed(SONGS), lake.serving()
    )


def _clean_dimension_updates(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return (
        cleaning.clean_songs(tables["song_updates"], per=["loaded_at"]),
        cleaning.clean_users(
            tables["user_updates"], tables.run_date, per=["loaded_at"]
        ),
    )
