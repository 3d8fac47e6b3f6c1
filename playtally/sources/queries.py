"""Read and write a directory's tables in each supported format. Writers return the stored data."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.catalog import get_latest_tracks, song_loads
from playtally.scratch import new_scratch_path
from playtally.sources.csv import read_written_csv, write_csv
from playtally.sources.parquet import read_table, write_by_day, write_snapshot
from playtally.sources.tables import open_tables


def stored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all play history Parquet files as one DataFrame."""
    return open_tables(spark, data_dir)["play_history"]


def catalog_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue as CSV. Strings round-trip unchanged, except that empty strings are read back as null."""
    path = new_scratch_path(spark, "catalog-csv")
    write_csv(open_tables(spark, data_dir)["raw_songs"], path)
    return read_written_csv(spark, path)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Parquet snapshot of the catalogue with all updates applied."""
    tables = open_tables(spark, data_dir)
    loads = song_loads(tables["raw_songs"], tables["song_updates"])
    return write_snapshot(get_latest_tracks(loads), new_scratch_path(spark, "songs"))


def plays_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plays as Parquet partitioned by day, with few files per partition."""
    plays = open_tables(spark, data_dir).plays("source_file")
    path = new_scratch_path(spark, "plays")
    write_by_day(plays, path)
    return read_table(spark, path, plays.schema).select(*plays.columns)
