"""Select the play files to process and archive them afterwards.

The archive tracks which file names have been processed. Selected files are claimed in a journal, so an
interrupted run resumes with the same files and target paths, regardless of what has arrived since.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.paths import archive_key
from playtally.operators.inbox import NEWEST_FIRST, classify_files
from playtally.plans.progress import IngestCheckpoint
from playtally.schemas import PLAYS
from playtally.scratch import materialize, scratch_scope
from playtally.session import run_concurrently
from playtally.sources.files import move_files, relist_files
from playtally.sources.inbox import FolderInbox
from playtally.sources.journal import FILE_IDENTITY, ClaimJournal
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import write_snapshot
from playtally.sources.play_store import PlayStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The claimed `files` to process, and the classification (`verdicts`) of all previously unclaimed inbox files."""

    files: DataFrame
    verdicts: DataFrame


def claim_files(
    spark: SparkSession,
    lake: LakeLayout,
    run_date: dt.date | None = None,
    prefer: str = NEWEST_FIRST,
    max_files: int | None = None,
) -> Batch:
    """Resume unfinished claims and claim new loadable files, limiting new files to the oldest `max_files` if set.

    The status of every new file, including rejected ones, is written to the `inbox` report.
    """
    journal = ClaimJournal(spark, lake)
    inbox_files, _ = run_concurrently(
        spark, FolderInbox(spark, lake.root).peek, journal.archived_names
    )
    claimed_files = _reconcile_open_claims(journal, inbox_files)
    known_names = journal.archived_names().unionByName(
        claimed_files.select("file_name")
    )
    new_files = inbox_files.join(claimed_files, FILE_IDENTITY, "left_anti")
    classified_files = write_snapshot(
        classify_files(new_files, known_names, prefer), lake.report("inbox")
    )

    status_counts = dict(classified_files.groupBy("status").count().collect())
    level = logging.WARNING if "rejected" in status_counts else logging.INFO
    log.log(
        level,
        "Waiting files by status: %s. Details are in %s",
        status_counts,
        lake.report("inbox"),
    )

    if "load" in status_counts:
        files_to_load = classified_files.filter(F.col("status") == "load").withColumn(
            "target_key", archive_key("object_key", run_date)
        )
        if max_files is not None:
            files_to_load = files_to_load.orderBy("modified_at", "object_key").limit(
                max_files
            )
        claimed_files = claimed_files.unionByName(journal.claim(files_to_load))
    return Batch(claimed_files, classified_files)


def _reconcile_open_claims(journal: ClaimJournal, inbox_files: DataFrame) -> DataFrame:
    """Return the open claims whose files are unchanged in the inbox, and close the others.

    Claims whose files reached the archive are complete. The remaining files were replaced or removed between runs, so
    their plays are rolled back. This keeps the store consistent with the archive, and replacements load as new files.
    """
    spark, lake = journal.spark, journal.lake
    if (claims := journal.open_claims()).isEmpty():
        return claims.limit(0)
    claims = materialize(claims)
    stale_claims = claims.join(inbox_files, FILE_IDENTITY, "left_anti")
    if not stale_claims.isEmpty():
        targets = relist_files(
            stale_claims.selectExpr("target_key AS object_key"), lake.root
        )
        archived = materialize(
            targets.selectExpr(
                "object_key AS target_key", "size_bytes", "true AS is_archived"
            )
        )
        stale_claims = materialize(
            stale_claims.join(archived, ["target_key", "size_bytes"], "left").fillna(
                {"is_archived": False}
            )
        )
        rollback_files = stale_claims.filter("NOT is_archived").selectExpr(
            "file_name AS source_file"
        )
        if not rollback_files.isEmpty():
            store = PlayStore(spark, lake.processed(PLAYS))
            days = store.days_of(rollback_files)
            log.warning(
                "Some files changed before they were archived; withdrawing their plays on %d days",
                len(days),
            )
            IngestCheckpoint(
                None,
                sorted({*days, *IngestCheckpoint.read(spark, lake).unpublished_days}),
            ).write(spark, lake)
            store.withdraw(rollback_files, days)
        journal.settle(stale_claims)
    return claims.join(inbox_files, FILE_IDENTITY, "left_semi")


def archive_files(lake: LakeLayout, batch: Batch) -> int:
    """Move a batch's files to the archive and return how many of them are now archived."""
    move_results = move_files(batch.files, lake.root)
    outcome_counts = dict(move_results.groupBy("outcome").count().collect())
    if moved_count := outcome_counts.pop("moved", 0):
        archived = move_results.filter("outcome = 'moved'").withColumn(
            "is_archived", F.lit(True)
        )
        ClaimJournal(move_results.sparkSession, lake).settle(archived)
    if outcome_counts:
        log.warning(
            "Some files were altered while they were processed and are not archived: %s",
            outcome_counts,
        )
    log.info("Archived %d files", moved_count)
    return moved_count


def run_archive(spark: SparkSession, root: str, run_date: dt.date | None = None) -> int:
    """Archive every loadable play file under the run date, without loading it.

    Use this as the final step when cleaning and publishing run as separate jobs; `run_ingest` already includes it.
    """
    lake = LakeLayout(root)
    with scratch_scope(spark):
        return archive_files(lake, claim_files(spark, lake, run_date))
