"""End-to-end ingestion: load incoming play files, publish the KPIs and archive the input."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.errors import EmptyInboxError
from playtally.operators.cleaning import clean_plays, clean_plays_with_counts
from playtally.operators.columns import compute_fingerprint
from playtally.operators.inbox import (
    NEWEST_FIRST,
    archived_names,
    get_latest_file,
    validate_files,
)
from playtally.plans.archive import Batch, archive_files, claim_files
from playtally.plans.progress import IngestCheckpoint
from playtally.plans.publish import publish_stale_days
from playtally.plans.transform import refresh_dimension
from playtally.schemas import PLAYS, SONGS, USERS, Dataset
from playtally.scratch import materialize, scratch_scope
from playtally.session import run_concurrently
from playtally.sources.inbox import FolderInbox, Inbox, read_raw_plays
from playtally.sources.journal import FILE_IDENTITY
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import append_if_absent, empty_table, read_table
from playtally.sources.play_store import PlayStore
from playtally.sources.publication_record import PublicationRecord
from playtally.sources.serving_table import ItemWriter, ServingTable
from playtally.sources.song_store import read_song_labels

log = logging.getLogger(__name__)

STAGES = ("store", "publish", "archive")

ARRIVAL_SCHEMA = (
    "object_key string, modified_at timestamp, size_bytes bigint, file_name string, status string, "
    "missing string, extras string, records_read bigint, plays_stored bigint"
)


def run_ingest(
    spark: SparkSession,
    root: str,
    run_date: dt.date | None = None,
    *,
    dimensions: Sequence[Dataset] = (SONGS, USERS),
    stop_after: str = "archive",
    prefer: str = NEWEST_FIRST,
    max_files: int | None = None,
    writer: ItemWriter | None = None,
) -> int:
    """Load the pending play files under `root`, publish the KPIs, and return the number of files archived.

    A file is considered processed only once it is archived, and every stage is idempotent. After a failure
    or an early exit via `stop_after`, the next run resumes from the persisted state. Rejected and duplicate
    files stay in the inbox without blocking other files. Run only one ingest at a time.

    `prefer` is the sort order for choosing among pending files with the same name. `max_files` limits the run to the
    oldest files and defers the rest. If given, `writer` receives the changed KPI items.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    lake = LakeLayout(root)
    store = PlayStore(spark, lake.processed(PLAYS))

    def claim_and_store_plays() -> tuple[Batch, IngestCheckpoint]:
        batch = claim_files(spark, lake, run_date, prefer, max_files)
        return batch, _store_plays(lake, store, batch)

    with scratch_scope(spark):
        dimension_tasks = [
            partial(refresh_dimension, spark, lake, dataset, run_date)
            for dataset in dimensions
        ]
        batch, checkpoint = run_concurrently(
            spark, claim_and_store_plays, *dimension_tasks
        )[0]
        log.info("Days with new plays: %d", len(checkpoint.unpublished_days))
        if stop_after == "store":
            return 0

        has_songs = storage.exists(spark, lake.processed(SONGS))
        songs = (
            read_song_labels(spark, lake.processed(SONGS))
            if has_songs
            else empty_table(spark, SONGS.schema)
        )
        publish_stale_days(
            ServingTable(spark, lake.serving(), writer),
            store,
            songs,
            checkpoint.unpublished_days,
        )
        IngestCheckpoint(checkpoint.stored_files).write(spark, lake)
        if stop_after == "publish":
            return 0

        return archive_files(lake, batch)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Return every file seen, with its status (`load`, `skipped`, `rejected`, `ignored`), header errors and counts."""
    return read_table(spark, LakeLayout(root).report("arrivals"), ARRIVAL_SCHEMA)


def _store_plays(lake: LakeLayout, store: PlayStore, batch: Batch) -> IngestCheckpoint:
    """Store a batch's plays unless the checkpoint already covers the same claims, and update the arrivals report."""
    spark = store.spark
    checkpoint = IngestCheckpoint.read(store.spark, lake)
    batch_fingerprint = compute_fingerprint(batch.files, [*FILE_IDENTITY, "run_id"])
    if batch_fingerprint == checkpoint.stored_files or batch.files.isEmpty():
        _record_arrivals(lake, batch)
        return checkpoint
    plays, row_counts = clean_plays_with_counts(
        read_raw_plays(FolderInbox(spark, lake.root), batch.files)
    )
    write_plays = partial(store.add, plays, from_table=True)
    affected_days, _ = run_concurrently(
        spark, write_plays, partial(_record_arrivals, lake, batch, row_counts)
    )
    checkpoint = IngestCheckpoint(
        batch_fingerprint, sorted({*affected_days, *checkpoint.unpublished_days})
    )
    checkpoint.write(spark, lake)
    return checkpoint


def _record_arrivals(
    lake: LakeLayout, batch: Batch, tallies: DataFrame | None = None
) -> None:
    """Append a batch's excluded files to the arrivals report, and its loaded files if given row counts (`tallies`)."""
    file_cols = [*FILE_IDENTITY, "file_name"]
    status_expr = (
        "if(status IN ('archived', 'superseded'), 'skipped', status) AS status"
    )
    excluded = batch.verdicts.filter("status != 'load'")
    arrivals = excluded.selectExpr(
        *file_cols,
        status_expr,
        "missing",
        "extras",
        "0L AS records_read",
        "0L AS plays_stored",
    )
    if tallies is not None:
        loaded = batch.files.join(
            tallies, F.col("file_name") == F.col("source_file"), "left"
        ).fillna(0)
        arrivals = arrivals.union(
            loaded.selectExpr(
                *file_cols, "'load'", "''", "''", "records_read", "plays_stored"
            )
        )
    append_if_absent(arrivals, lake.report("arrivals"), [*FILE_IDENTITY, "status"])


def import_history(spark: SparkSession, root: str, history: DataFrame) -> None:
    """Import historical plays from a previous store. The next ingest then republishes all days."""
    lake = LakeLayout(root)
    PublicationRecord.of(ServingTable(spark, lake.serving())).mark_stale()
    PlayStore(spark, lake.processed(PLAYS)).import_history(history)


def ingest_latest(
    inbox: Inbox, archive_listing: DataFrame, store: PlayStore
) -> DataFrame:
    """Ingest only the latest inbox file and return a one-row summary of the result.

    `outcome` is `rejected` (see `missing` and `extras`), `skipped` if the file name is in
    `archive_listing`, or `loaded`, with the distinct play count in `plays_loaded`.
    """
    outcome = (
        F.when(~F.col("ok"), "rejected")
        .when(F.col("known"), "skipped")
        .otherwise("loaded")
    )
    validated = validate_files(
        inbox.peek(get_latest_file(inbox.listing())), archived_names(archive_listing)
    )
    latest_file = materialize(validated.withColumn("outcome", outcome))
    file_row = latest_file.select("object_key", "outcome", "missing", "extras").first()
    if file_row is None:
        raise EmptyInboxError("No play file is waiting in the inbox")

    loaded_count = 0
    if file_row.outcome == "rejected":
        log.warning(
            "Rejected %s: missing [%s], extra [%s]",
            file_row.object_key,
            file_row.missing,
            file_row.extras,
        )
    elif file_row.outcome == "loaded":
        with scratch_scope(store.spark):
            plays = materialize(clean_plays(read_raw_plays(inbox, latest_file)))
            store.add(plays)
            loaded_count = plays.count()
    plays_loaded = F.lit(loaded_count).cast("bigint").alias("plays_loaded")
    return latest_file.select(
        "object_key", "modified_at", "outcome", plays_loaded, "missing", "extras"
    )
