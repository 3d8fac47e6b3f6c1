"""Incoming files, read from a directory or from a table export that includes their contents."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.paths import INBOX_PREFIX, base_name
from playtally.operators.csv_pieces import SplitFiles, assemble_records
from playtally.operators.csv_records import CsvFiles, get_max_whole_file_bytes
from playtally.operators.inbox import filter_csv_files
from playtally.schemas import PLAYS, Dataset
from playtally.scratch import materialize
from playtally.session import get_max_partition_bytes
from playtally.sources.csv import read_split_files
from playtally.sources.files import list_files, read_contents, with_first_lines


class Inbox(ABC):
    """A set of files that can be listed and then read selectively."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return a snapshot of `object_key`, `modified_at` and `size_bytes` for every file."""

    @abstractmethod
    def peek(self, files: DataFrame | None = None) -> DataFrame:
        """Return the given files with their `first_line`. Defaults to all files in the inbox."""

    @abstractmethod
    def parse(self, files: DataFrame) -> CsvFiles:
        """Read the given files as CSV."""


@dataclass(frozen=True)
class FolderInbox(Inbox):
    """An inbox backed by the files under `prefix` in a root directory, including subdirectories."""

    spark: SparkSession
    root: str
    prefix: str = INBOX_PREFIX

    def listing(self) -> DataFrame:
        return list_files(self.spark, self.root, self.prefix)

    def peek(self, files: DataFrame | None = None) -> DataFrame:
        return materialize(
            with_first_lines(self.listing() if files is None else files, self.root)
        )

    def parse(self, files: DataFrame) -> CsvFiles:
        size = F.col("size_bytes")
        is_large = size > get_max_whole_file_bytes(self.spark)
        small_file_bytes, large_file_count = files.agg(
            F.sum(F.when(~is_large, size)), F.count_if(is_large)
        ).first()
        small_files = read_contents(
            files.filter(~is_large),
            self.root,
            (small_file_bytes or 0) // get_max_partition_bytes(self.spark),
        )
        return CsvFiles(
            small_files,
            (
                read_split_files(files.filter(is_large), self.root)
                if large_file_count
                else None
            ),
        )


@dataclass(frozen=True)
class TableInbox(Inbox):
    """An inbox backed by a table of `object_key`, `modified_at` and `content`, filtered to keys starting with `prefix`."""

    objects: DataFrame
    prefix: str = INBOX_PREFIX

    def listing(self) -> DataFrame:
        return self._files().drop("content")

    def peek(self, files: DataFrame | None = None) -> DataFrame:
        return (
            self._files(files)
            .withColumn("first_line", F.substring_index("content", "\n", 1))
            .drop("content")
        )

    def parse(self, files: DataFrame) -> CsvFiles:
        contents = self._files(files)
        split_size = get_max_whole_file_bytes(contents.sparkSession)
        is_large = F.col("size_bytes") > split_size
        large_files = contents.filter(is_large)
        return CsvFiles(
            contents.filter(~is_large),
            None if large_files.isEmpty() else _split_contents(large_files, split_size),
        )

    def _files(self, selected_files: DataFrame | None = None) -> DataFrame:
        files = self.objects.filter(F.col("object_key").startswith(self.prefix))
        if selected_files is not None:
            files = files.join(
                selected_files.select("object_key"), "object_key", "left_semi"
            )
        return files.withColumn("size_bytes", F.octet_length("content").cast("bigint"))


def read_raw_plays(inbox: Inbox, files: DataFrame) -> DataFrame:
    """Read the given play files as string columns, adding `source_file` to each record."""
    records = inbox.parse(files).select(PLAYS.columns)
    return records.select(*PLAYS.columns, base_name("object_key").alias("source_file"))


def scan_deliveries(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read all CSV files under `raw/<dataset>/`, returning `object_key` and the dataset's columns as strings."""
    inbox = FolderInbox(spark, root, f"raw/{dataset.name}/")
    return inbox.parse(filter_csv_files(inbox.listing())).select(dataset.columns)


def _split_contents(files: DataFrame, split_size: int) -> SplitFiles:
    """Split each `content` at the first newline after every `split_size` characters, and repartition the splits."""
    key_columns = ["object_key", "piece"]
    split_expr = F.regexp_extract_all(
        "content", F.lit(rf"(?s).{{1,{split_size}}}+[^\n]*+\n?"), 0
    )
    splits = materialize(
        files.select(
            "object_key", F.posexplode(split_expr).alias("piece", "content")
        ).repartition(*key_columns)
    )
    return assemble_records(
        splits.select(key_columns),
        lambda selected_splits: splits.join(selected_splits, key_columns),
    )
