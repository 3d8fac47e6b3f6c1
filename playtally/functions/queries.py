"""Queries that show each column function's input and output over a table directory, for inspecting real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import dates, keys, numbers, paths
from playtally.functions.parsing import parse
from playtally.operators.items import build_kpi_items
from playtally.operators.kpis import GENRE_DAY, compute_listening_metrics
from playtally.schemas import SONGS
from playtally.sources.tables import open_tables


def folded_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw title with its trimmed, lowercased form."""
    return open_tables(spark, tables_dir)["raw_songs"].select(
        "track_name", parse("track_name", "folded").alias("folded")
    )


def parsed_explicit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw `explicit` value with its parsed boolean."""
    return open_tables(spark, tables_dir)["raw_songs"].select(
        "explicit", parse("explicit", "boolean").alias("parsed")
    )


def parsed_listen_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw `listen_time` value with its parsed timestamp."""
    parsed = parse("listen_time", "timestamp")
    return open_tables(spark, tables_dir)["raw_streams"].select(
        "listen_time", parsed.alias("parsed")
    )


def parsed_signup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw `created_at` value with its parsed date."""
    return open_tables(spark, tables_dir)["raw_users"].select(
        "created_at", parse("created_at", "date").alias("parsed")
    )


def play_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stored `listen_time` with its UTC event date."""
    return open_tables(spark, tables_dir)["play_history"].select(
        "listen_time", dates.event_day("listen_time").alias("day")
    )


def account_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's sign-up date and account age as of the run date."""
    return (
        open_tables(spark, tables_dir)
        .users()
        .select("user_id", "created_at", "account_age_days")
    )


def play_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the entity key for each stored play."""
    return (
        open_tables(spark, tables_dir)
        .plays()
        .select("user_id", "track_id", keys.stream_key().alias("uuid"))
    )


def song_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the entity key for each song."""
    key = keys.entity_key(SONGS.record_type, "track_id")
    return open_tables(spark, tables_dir).songs().select("track_id", key.alias("uuid"))


def kpi_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each KPI item's hash key with its natural key columns."""
    tables = open_tables(spark, tables_dir)
    return build_kpi_items(tables.plays(), tables.songs()).select(
        *keys.KPI_ITEM_KEY, "uuid"
    )


def served_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each average listening time in its computed, stored and exported forms."""
    avg_col = "avg_listening_time_ms"
    serving_cols = numbers.round_metric(avg_col).alias("stored"), numbers.metric_text(
        avg_col
    ).alias("exported")
    return compute_listening_metrics(
        open_tables(spark, tables_dir).enriched_plays()
    ).select(*GENRE_DAY, avg_col, *serving_cols)


def key_parts(
    spark: SparkSession, tables_dir: str, bucket: str = "example-bucket"
) -> DataFrame:
    """Split each archived file's URI into bucket, key, parent prefix and base name, then rebuild the URI."""
    files_df = open_tables(spark, tables_dir)["archive_files"]
    uri = paths.object_uri(F.lit(bucket), "object_key")
    parts_df = files_df.select(
        paths.uri_bucket(uri).alias("bucket"), paths.uri_key(uri).alias("object_key")
    )
    return parts_df.select(
        "*",
        paths.parent_prefix("object_key").alias("folder"),
        paths.base_name("object_key").alias("file_name"),
        paths.object_uri("bucket", "object_key").alias("uri"),
    )


def archive_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the target archive key of each pending play file for the run date."""
    tables = open_tables(spark, tables_dir)
    target_key = paths.archive_key("object_key", tables.run_date)
    return tables.inbox().listing().select("object_key", target_key.alias("target_key"))
