"""Persistent journal of the play files claimed for processing and their outcomes."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.functions.paths import ARCHIVE_PREFIX
from playtally.operators.inbox import archived_names
from playtally.sources.files import list_files
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import create_append_writer, read_table, write_snapshot

# Columns that distinguish a file from a later upload to the same key.
FILE_IDENTITY = ["object_key", "modified_at", "size_bytes"]

_FILE_SCHEMA = (
    "object_key string, modified_at timestamp, size_bytes bigint, file_name string"
)
CLAIM_SCHEMA = f"{_FILE_SCHEMA}, target_key string, run_id string"
SETTLED_SCHEMA = "run_id string, file_name string, is_archived boolean, scan_id string"


@dataclass(frozen=True)
class ClaimJournal:
    """Append-only tables under `state/` that track the files each run claims and whether they were archived.

    Archived file names come from the latest archive scan plus the files archived since, so a routine run only
    reads Parquet and never lists the archive.
    """

    spark: SparkSession
    lake: LakeLayout

    def claims(self) -> DataFrame:
        """Return every file ever claimed for processing, with its `target_key` in the archive."""
        return read_table(self.spark, self.lake.state("journal"), CLAIM_SCHEMA)

    def open_claims(self) -> DataFrame:
        """Return the claims that have no recorded outcome yet."""
        return (
            self.claims()
            .filter("run_id IS NOT NULL")
            .join(self._settled(), ["run_id", "file_name"], "left_anti")
        )

    def claim(self, files: DataFrame) -> DataFrame:
        """Append the listed files to the journal with their `file_name` and `target_key`, and return the new entries."""
        entries = files.select(
            *FILE_IDENTITY,
            "file_name",
            "target_key",
            F.lit(uuid.uuid4().hex).alias("run_id"),
        )
        create_append_writer(entries).parquet(self.lake.state("journal"))
        return entries

    def settle(self, claims: DataFrame) -> None:
        """Close the claims, recording `is_archived` for each. Names of files that were not archived can be reused."""
        scan_id = F.lit(self._scan_id()).cast("string").alias("scan_id")
        create_append_writer(
            claims.select("run_id", "file_name", "is_archived", scan_id)
        ).parquet(self.lake.state("settled"))

    def archived_names(self) -> DataFrame:
        """Return the `file_name` of every archived play file. The first call scans the archive."""
        scan_id = self._scan_id() or self.scan_archive()
        archived_since_scan = self._settled().filter(
            F.col("is_archived") & (F.col("scan_id") == scan_id)
        )
        scanned_names = read_table(
            self.spark, self.lake.state("archive_names"), "file_name string"
        )
        return scanned_names.union(archived_since_scan.select("file_name"))

    def scan_archive(self) -> str:
        """Rescan the archive and return the scan ID. Use after adding or removing archived files manually."""
        marker_path = self.lake.state("archive_scan")
        scan_id = uuid.uuid4().hex
        names = archived_names(list_files(self.spark, self.lake.root, ARCHIVE_PREFIX))
        storage.write_marker(self.spark, marker_path, "")
        write_snapshot(names, self.lake.state("archive_names"))
        storage.write_marker(self.spark, marker_path, scan_id)
        return scan_id

    def _scan_id(self) -> str | None:
        return storage.read_marker(self.spark, self.lake.state("archive_scan"))

    def _settled(self) -> DataFrame:
        return read_table(self.spark, self.lake.state("settled"), SETTLED_SCHEMA)
