"""Compute the KPIs and keep the serving table in sync with the plays and the catalog.

A day is always recomputed from all its stored plays and fully overwritten. This keeps distinct counts exact,
handles late-arriving plays of any age, and removes titles that dropped out of a top-k list.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.catalog import find_changed_tracks
from playtally.operators.columns import compute_fingerprint
from playtally.operators.enrichment import select_plays_with_day
from playtally.operators.items import diff_genre_metrics, diff_items, build_kpi_items
from playtally.operators.joins import lookup
from playtally.schemas import SONG_LABEL_COLUMNS, STORED_PLAY_SCHEMA
from playtally.scratch import materialize, scratch_scope
from playtally.session import run_concurrently
from playtally.sources.parquet import collect_distinct_days
from playtally.sources.play_store import PlayStore
from playtally.sources.publication_record import PublicationRecord
from playtally.sources.serving_table import ItemWriter, ServingTable
from playtally.sources.song_store import read_song_labels


def run_kpi_job(
    spark: SparkSession,
    plays_path: str,
    songs_path: str,
    serving_path: str,
    writer: ItemWriter | None = None,
) -> ServingTable:
    """Publish the six KPIs for all days from the play and song Parquet directories."""
    serving = ServingTable(spark, serving_path, writer)
    plays = spark.read.schema(STORED_PLAY_SCHEMA).parquet(plays_path)
    with scratch_scope(spark):
        publish(
            serving, select_plays_with_day(plays), read_song_labels(spark, songs_path)
        )
    return serving


def publish(
    serving: ServingTable,
    plays: DataFrame,
    songs: DataFrame,
    days: Collection[str] | None = None,
) -> None:
    """Publish the given ISO dates, or the full table. `plays` must have a `day` column and all plays for those days."""
    publication = PublicationRecord.of(serving)
    if publication.catalog is not None and days is None:
        _publish_with_checkpoint(
            serving,
            publication,
            plays,
            songs,
            compute_fingerprint(songs, SONG_LABEL_COLUMNS),
            days,
        )
    else:
        publication.mark_stale(days or ())
        serving.publish(build_kpi_items(plays, songs), days)


def publish_stale_days(
    serving: ServingTable, store: PlayStore, songs: DataFrame, days: Collection[str]
) -> None:
    """Publish the ISO dates affected by new plays or by track title or genre changes since the last publication.

    Only plays for those days are read. A full refresh happens only if the table has no publication record.
    """
    publication = PublicationRecord.of(serving)
    fingerprint = compute_fingerprint(songs, SONG_LABEL_COLUMNS)
    if publication.catalog is None:
        _publish_with_checkpoint(
            serving,
            publication,
            select_plays_with_day(store.read()),
            songs,
            fingerprint,
            None,
        )
    elif stale_days := {
        *days,
        *publication.stale_days,
        *(
            publication.days_relabelled_by(songs)
            if fingerprint != publication.catalog
            else ()
        ),
    }:
        _publish_with_checkpoint(
            serving,
            publication,
            select_plays_with_day(store.read(stale_days)),
            songs,
            fingerprint,
            stale_days,
        )
    elif fingerprint != publication.catalog:
        publication.mark_current(songs, fingerprint)


def _publish_with_checkpoint(
    serving: ServingTable,
    publication: PublicationRecord,
    plays: DataFrame,
    songs: DataFrame,
    catalog_fingerprint: str,
    days: Collection[str] | None,
) -> None:
    """Publish all stale days, marking them first so that a restart recomputes them with the catalog current then."""
    publication.mark_stale(days)
    run_concurrently(
        serving.spark,
        lambda: serving.publish(build_kpi_items(plays, songs), days),
        lambda: publication.store_counts(plays),
    )
    publication.mark_current(songs, catalog_fingerprint)


def merge_batch(
    serving: ServingTable,
    store: PlayStore,
    songs: DataFrame,
    new_plays: DataFrame,
    deduplicate_across_files: bool = False,
) -> DataFrame:
    """Store cleaned plays, publish the affected days, and return the items that changed."""
    affected_days = store.add(new_plays, deduplicate_across_files)
    previous_items = materialize(serving.read(affected_days))
    publish(
        serving, select_plays_with_day(store.read(affected_days)), songs, affected_days
    )
    return materialize(diff_items(previous_items, serving.read(affected_days)))


def audit(serving: ServingTable, plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Diff the serving table against KPIs recomputed from all `plays` (with a `day` column). Empty if up to date."""
    return diff_items(serving.read(), build_kpi_items(plays, songs))


def restate_kpis(
    serving: ServingTable, plays: DataFrame, old_songs: DataFrame, new_songs: DataFrame
) -> DataFrame:
    """Republish the days with plays of tracks whose title or genre changed, and return the changed genre metrics."""
    new_songs = materialize(new_songs.select(*SONG_LABEL_COLUMNS))
    affected_days = collect_distinct_days(
        lookup(
            plays,
            materialize(find_changed_tracks(old_songs, new_songs)),
            "track_id",
            "left_semi",
        )
    )

    previous_items = materialize(serving.read(affected_days))
    publish(
        serving,
        plays.filter(
            F.col("day").isin([F.lit(day).cast("date") for day in affected_days])
        ),
        new_songs,
        affected_days,
    )
    return materialize(diff_genre_metrics(previous_items, serving.read(affected_days)))
