"""Transform job that cleans the CSV inputs and writes the three processed tables."""

import datetime as dt
from functools import partial

from pyspark.sql import SparkSession

from playtally import storage
from playtally.functions.dates import today
from playtally.operators.cleaning import clean_plays, clean_songs, clean_users
from playtally.operators.columns import compute_fingerprint
from playtally.plans.validate import run_validation
from playtally.schemas import PLAYS, SONGS, USERS, Dataset
from playtally.scratch import scratch_scope
from playtally.session import run_concurrently
from playtally.sources.csv import read_play_csv, read_written_csv
from playtally.sources.lake import LakeLayout
from playtally.sources.parquet import write_snapshot
from playtally.sources.play_store import PlayStore
from playtally.sources.song_store import replace_songs


def run_transform(
    spark: SparkSession, plays_path: str, root: str, run_date: dt.date | None = None
) -> None:
    """Clean the play CSV at `plays_path` and the validated songs and users under `root`, and write them as Parquet.

    Retries are idempotent: plays are inserted only if absent and the dimensions are overwritten.
    """
    lake = LakeLayout(root)

    def store_plays() -> None:
        PlayStore(spark, lake.processed(PLAYS)).add(
            clean_plays(read_play_csv(spark, plays_path))
        )

    dimension_tasks = [
        partial(store_dimension, spark, lake, dataset, run_date)
        for dataset in (SONGS, USERS)
    ]
    with scratch_scope(spark):
        run_concurrently(spark, store_plays, *dimension_tasks)


def store_dimension(
    spark: SparkSession,
    lake: LakeLayout,
    dataset: Dataset,
    run_date: dt.date | None = None,
) -> None:
    """Clean the validated songs or users and overwrite their processed table."""
    validated = read_written_csv(spark, lake.validated(dataset))
    if dataset is SONGS:
        replace_songs(clean_songs(validated), lake.processed(SONGS))
    else:
        write_snapshot(clean_users(validated, run_date), lake.processed(USERS))


def refresh_dimension(
    spark: SparkSession,
    lake: LakeLayout,
    dataset: Dataset,
    run_date: dt.date | None = None,
) -> bool:
    """Validate, clean and store the raw songs or users, unless the source files are unchanged since the last refresh.

    Users are also refreshed on a new run date, because account age depends on it. Returns whether a refresh ran.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(lake.raw(dataset))
    )
    fingerprint = compute_fingerprint(files, ["path", "modificationTime", "length"])
    source_version = (
        f"{fingerprint} {run_date or today()}" if dataset is USERS else fingerprint
    )
    marker_path = storage.join(lake.processed(dataset), "_source")
    if storage.read_marker(spark, marker_path) == source_version:
        return False
    run_validation(spark, {dataset: lake.raw(dataset)}, lake.validated_root)
    store_dimension(spark, lake, dataset, run_date)
    storage.write_marker(spark, marker_path, source_version)
    return True
