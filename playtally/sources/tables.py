"""Input tables for the built-in queries, read from a folder of Parquet exports or from a data lake root."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally import storage
from playtally.functions.dates import today
from playtally.functions.paths import ARCHIVE_PREFIX, INBOX_PREFIX
from playtally.operators.cleaning import clean_plays, clean_songs, clean_users
from playtally.operators.enrichment import select_plays_with_day, enrich_plays
from playtally.operators.inbox import filter_csv_files
from playtally.schemas import PLAYS, RAW_PLAY_SCHEMA, SONGS, STORED_PLAY_SCHEMA, USERS
from playtally.scratch import materialize
from playtally.sources.csv import read_csv
from playtally.sources.files import list_files
from playtally.sources.inbox import FolderInbox, Inbox, TableInbox, read_raw_plays
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import empty_table

# Date of the exports. Queries use it as their run date so that results are reproducible.
EXPORT_DATE = dt.date(2024, 7, 15)

SCHEMAS = {
    "play_history": STORED_PLAY_SCHEMA,
    "raw_streams": RAW_PLAY_SCHEMA,
    "raw_songs": SONGS.text_schema,
    "raw_users": USERS.text_schema,
    "song_updates": f"{SONGS.text_schema}, loaded_at timestamp",
    "user_updates": f"{USERS.text_schema}, loaded_at timestamp",
    "inbox_files": "object_key string, modified_at timestamp, content string",
    "archive_files": "object_key string, modified_at timestamp",
}


@dataclass(frozen=True)
class Tables:
    """Access to the `<folder>/<name>.parquet` exports by name, and to the cleaned tables most queries use."""

    spark: SparkSession
    folder: str
    run_date: dt.date = EXPORT_DATE

    def path(self, name: str) -> str:
        return storage.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def plays(self, *extra_columns: str) -> DataFrame:
        """Return the stored plays with a day column."""
        return select_plays_with_day(self["play_history"], *extra_columns)

    def new_plays(self) -> DataFrame:
        """Return the cleaned plays that have not been stored yet."""
        return clean_plays(self["raw_streams"])

    def songs(self) -> DataFrame:
        return clean_songs(self["raw_songs"])

    def users(self) -> DataFrame:
        return clean_users(self["raw_users"], self.run_date)

    def enriched_plays(self) -> DataFrame:
        return enrich_plays(self.plays(), self.songs())

    def inbox(self, prefix: str = INBOX_PREFIX) -> Inbox:
        return TableInbox(self["inbox_files"], prefix)


class LakeTables(Tables):
    """The same tables, read from the data lake. New plays come from the inbox, and the update tables are empty."""

    def path(self, name: str) -> str:
        lake = LakeLayout(self.folder)
        return {
            "play_history": lake.processed(PLAYS),
            "raw_streams": storage.join(lake.root, INBOX_PREFIX),
            "raw_songs": lake.raw(SONGS),
            "raw_users": lake.raw(USERS),
        }[name]

    def __getitem__(self, name: str) -> DataFrame:
        match name:
            case "play_history":
                return super().__getitem__(name).drop("origin", "day")
            case "raw_streams":
                return materialize(
                    read_raw_plays(
                        self.inbox(), filter_csv_files(self.inbox().listing())
                    )
                )
            case "raw_songs" | "raw_users":
                return read_csv(self.spark, self.path(name))
            case "archive_files":
                return list_files(self.spark, self.folder, ARCHIVE_PREFIX).drop(
                    "size_bytes"
                )
            case "song_updates" | "user_updates":
                return empty_table(self.spark, SCHEMAS[name])
        raise KeyError(name)

    def songs(self) -> DataFrame:
        return self.spark.read.parquet(LakeLayout(self.folder).processed(SONGS))

    def users(self) -> DataFrame:
        return self.spark.read.parquet(LakeLayout(self.folder).processed(USERS))

    def inbox(self, prefix: str = INBOX_PREFIX) -> Inbox:
        return FolderInbox(self.spark, self.folder, prefix or "raw/")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in `folder`, treating it as a data lake root if it contains processed plays."""
    if storage.exists(spark, LakeLayout(folder).processed(PLAYS)):
        return LakeTables(spark, folder, today())
    return Tables(spark, folder)
