"""Ingest, clean and analyse song plays. Jobs exit with status 1 on invalid input."""

import datetime as dt
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.errors import InputError
from playtally.functions.paths import ARCHIVE_PREFIX
from playtally.functions.text import NA_TOKENS
from playtally.operators.cleaning import clean_plays
from playtally.operators.enrichment import select_plays_with_day
from playtally.operators.kpis import KPI_TYPES
from playtally.plans import (
    archive,
    entities,
    ingest,
    maintenance,
    publish,
    transform,
    validate,
)
from playtally.queries import discover_queries
from playtally.schemas import (
    DATASETS,
    PLAYS,
    RAW_PLAY_SCHEMA,
    SONGS,
    STORED_PLAY_SCHEMA,
    USERS,
)
from playtally.scratch import scratch_scope
from playtally.session import build_session
from playtally.sources.csv import read_csv, read_play_csv
from playtally.sources.files import list_files
from playtally.sources.inbox import FolderInbox
from playtally.sources.journal import ClaimJournal
from playtally.sources.lake import LakeLayout
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ServingTable, export_items
from playtally.sources.song_store import read_song_labels
from playtally.streaming import genre_windows, inbox, plays, sessions, user_tracks
from playtally.streaming.micro_batches import read_parquet_stream

log = logging.getLogger("playtally")

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result_df = args.run(spark, args)
            if result_df is not None and args.output:
                result_df.write.parquet(args.output)
            elif result_df is not None:
                result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load all pending play files, publish the KPIs and archive the files."""
    ingest.run_ingest(
        spark, args.root, args.run_date, stop_after=args.stop_after, writer=args.writer
    )


def _ingest_latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate, clean and store only the latest pending play file."""
    store = PlayStore(spark, LakeLayout(args.root).processed(PLAYS))
    return ingest.ingest_latest(
        FolderInbox(spark, args.root),
        list_files(spark, args.root, ARCHIVE_PREFIX),
        store,
    )


def _check_inbox(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report missing columns and complete records for each pending CSV file."""
    return validate.build_inbox_report(FolderInbox(spark, args.root, "raw/"))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate that raw inputs have the required columns and write their complete rows as CSV."""
    inputs = {
        dataset: path for dataset in DATASETS if (path := getattr(args, dataset.name))
    }
    if not inputs:
        raise InputError("Give at least one of --streams, --songs and --users")
    validate.run_validation(spark, inputs, args.validated, args.na_token or NA_TOKENS)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean a play CSV and the validated songs and users, and write them as Parquet."""
    transform.run_transform(spark, args.plays, args.root, args.run_date)


def _publish_kpis(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish KPIs for all days from the processed plays and songs."""
    plays_path, songs_path = (
        storage.join(args.processed, dataset.name) for dataset in (PLAYS, SONGS)
    )
    publish.run_kpi_job(spark, plays_path, songs_path, args.serving, args.writer)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a play CSV into the store, republish the affected days and list the KPIs that changed."""
    lake = LakeLayout(args.root)
    serving = ServingTable(spark, lake.serving(), args.writer)
    store = PlayStore(spark, lake.processed(PLAYS))
    songs_df = read_song_labels(spark, lake.processed(SONGS))
    batch_df = clean_plays(read_play_csv(spark, args.plays))
    return publish.merge_batch(
        serving, store, songs_df, batch_df, args.once_across_files
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List published KPIs that differ from those recomputed from the stored plays and songs."""
    lake = LakeLayout(args.root)
    plays_df = select_plays_with_day(PlayStore(spark, lake.processed(PLAYS)).read())
    return publish.audit(
        ServingTable(spark, lake.serving()),
        plays_df,
        read_song_labels(spark, lake.processed(SONGS)),
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move every loadable play file to the archive, without loading it."""
    archive.run_archive(spark, args.root, args.run_date)


def _rescan_archive(spark: SparkSession, args: Namespace) -> None:
    """Rescan the archive after files have been added or removed manually."""
    ClaimJournal(spark, LakeLayout(args.root)).scan_archive()


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows of a play CSV that fail cleaning, along with their rejection reasons."""
    maintenance.quarantine_plays(
        read_play_csv(spark, args.plays), LakeLayout(args.root).report("quarantine")
    )


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Import history from an existing Parquet store of processed plays."""
    ingest.import_history(
        spark, args.root, spark.read.schema(STORED_PLAY_SCHEMA).parquet(args.plays)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a Parquet play store, with a small number of files per day."""
    maintenance.compact_plays(spark, args.plays, args.target)


def _record_catalog(spark: SparkSession, args: Namespace) -> None:
    """Append a song catalogue load and rebuild the title and genre history."""
    lake = LakeLayout(args.root)
    loaded_at = (
        args.loaded_at
        if args.loaded_at.tzinfo
        else args.loaded_at.replace(tzinfo=dt.UTC)
    )
    songs_df = read_csv(
        spark, args.songs or lake.raw(SONGS), exact_names=False, dataset=SONGS
    )
    loads_df = maintenance.append_song_loads(
        songs_df.withColumn("loaded_at", F.lit(loaded_at)), lake.state("song_loads")
    )
    maintenance.write_song_history(loads_df, lake.serving("song_history"))


def _load_entities(spark: SparkSession, args: Namespace) -> None:
    """Upsert the processed songs, users and plays into the entity table."""
    lake = LakeLayout(args.root)
    table = entities.open_entity_table(spark, lake.serving("entities"))
    entities.load_dimensions(
        table,
        *(spark.read.parquet(lake.processed(dataset)) for dataset in (SONGS, USERS)),
    )
    entities.load_plays(table, PlayStore(spark, lake.processed(PLAYS)).read())


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up published KPIs."""
    return (
        ServingTable(spark, args.serving)
        .lookup(args.kpi, args.genre, args.first_day, args.last_day)
        .drop("uuid")
    )


def _export_items(spark: SparkSession, args: Namespace) -> None:
    """Export the published KPIs as type-tagged JSON items for a key-value store."""
    export_items(ServingTable(spark, args.serving).read(), args.target)


def _watch_inbox(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming play files once per file name, publish their KPIs and archive the files."""
    inbox.start_inbox_ingestion(
        spark, args.root, args.files_per_batch, args.every, args.writer
    ).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table by streaming Parquet play files from a directory."""
    lake = LakeLayout(args.root)
    schema = (
        STORED_PLAY_SCHEMA
        if args.table in ("genre_windows", "sessions")
        else RAW_PLAY_SCHEMA
    )
    plays_df = read_parquet_stream(spark, args.plays, schema, args.files_per_batch)
    match args.table:
        case "plays":
            query = plays.start_cleaning_stream(plays_df, lake.root, args.every)
        case "kpis":
            query = plays.start_kpi_refresh(
                plays_df, lake.root, args.every, args.writer
            )
        case "user_tracks":
            query = user_tracks.start_user_track_stream(
                plays_df, lake.serving(args.table), args.every
            )
        case "genre_windows":
            query = genre_windows.start_genre_window_stream(
                plays_df, lake.processed(SONGS), lake.serving(args.table), args.every
            )
        case _:
            query = sessions.start_session_stream(
                plays_df, lake.serving(args.table), args.every
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query against a data lake root or a directory of Parquet exports."""
    query = discover_queries()[args.name]
    if args.cutoff is None:
        return query(spark, args.tables)
    if "cutoff" not in inspect.signature(query).parameters:
        raise InputError(f"{args.name} takes no cutoff")
    return query(spark, args.tables, cutoff=args.cutoff)


def _build_parser() -> ArgumentParser:
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "--root": {
            "required": True,
            "help": "folder that holds raw/, processed/, serving/ and archive/",
        },
        "--run-date": {
            **date_kwargs,
            "help": "date for account ages and the archive folder (default: today)",
        },
        "--stop-after": {
            "choices": ingest.STAGES,
            "default": "archive",
            "help": "end early; the next run finishes",
        },
        **{
            f"--{dataset.name}": {
                "help": f"raw {dataset.name}: CSV file, folder or Parquet"
            }
            for dataset in DATASETS
        },
        "--validated": {
            "required": True,
            "help": "folder to write the validated datasets to",
        },
        "--na-token": {
            "action": "append",
            "help": "text that means a missing value (default: NA, NULL and others)",
        },
        "--plays": {"required": True, "help": "file or folder to read plays from"},
        "--processed": {
            "required": True,
            "help": "folder that holds streams/ and songs/",
        },
        "--serving": {"required": True, "help": "folder of the KPI serving table"},
        "--target": {"required": True, "help": "new folder to write"},
        "--output": {
            "help": "new folder to write the result to as Parquet (default: show the first rows)"
        },
        "--kpi": {
            "action": "append",
            "choices": KPI_TYPES,
            "help": "KPI type; may be repeated",
        },
        "--genre": {"help": "genre in lower case"},
        "--first-day": date_kwargs,
        "--last-day": date_kwargs,
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, e.g. '10 minutes' (default: catch up and stop)",
        },
        "--files-per-batch": {"type": int, "metavar": "N"},
        "--writer": {
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:OBJECT",
            "help": "is sent the changed KPIs",
        },
        "--tables": {
            "required": True,
            "help": "root of an ingest, or folder of <table>.parquet exports",
        },
        "--cutoff": {
            **date_kwargs,
            "help": "for predictions: the first day that is not learned from",
        },
        "--once-across-files": {
            "action": "store_true",
            "help": "skip plays that any file has brought before",
        },
        "--loaded-at": {
            "required": True,
            "type": dt.datetime.fromisoformat,
            "help": "time of the delivery, in UTC",
        },
        "table": {
            "choices": ["plays", "kpis", "user_tracks", "genre_windows", "sessions"]
        },
        "name": {
            "choices": list(discover_queries()),
            "metavar": "name",
            "help": "see the list command",
        },
    }
    parser = ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *flags: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])

    add_command("ingest", _ingest, "--root", "--run-date", "--stop-after", "--writer")
    add_command("ingest-latest", _ingest_latest, "--root", "--output")
    add_command("check-inbox", _check_inbox, "--root", "--output")
    add_command(
        "validate",
        _validate,
        "--streams",
        "--songs",
        "--users",
        "--validated",
        "--na-token",
    )
    add_command("transform", _transform, "--plays", "--root", "--run-date")
    add_command("kpis", _publish_kpis, "--processed", "--serving", "--writer")
    add_command(
        "merge",
        _merge,
        "--plays",
        "--root",
        "--once-across-files",
        "--writer",
        "--output",
    )
    add_command("audit", _audit, "--root", "--output")
    add_command("archive", _archive, "--root", "--run-date")
    add_command("rescan-archive", _rescan_archive, "--root")
    add_command("quarantine", _quarantine, "--plays", "--root")
    add_command("import-history", _import_history, "--plays", "--root")
    add_command("compact", _compact, "--plays", "--target")
    add_command("record-catalog", _record_catalog, "--root", "--songs", "--loaded-at")
    add_command("load-entities", _load_entities, "--root")
    add_command(
        "lookup",
        _lookup,
        "--serving",
        "--kpi",
        "--genre",
        "--first-day",
        "--last-day",
        "--output",
    )
    add_command("export-items", _export_items, "--serving", "--target")
    add_command(
        "watch-inbox",
        _watch_inbox,
        "--root",
        "--every",
        "--files-per-batch",
        "--writer",
    )
    add_command(
        "stream",
        _stream,
        "table",
        "--plays",
        "--root",
        "--every",
        "--files-per-batch",
        "--writer",
    )
    add_command("query", _query, "name", "--tables", "--cutoff", "--output")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
