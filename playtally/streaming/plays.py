"""Streaming jobs that clean raw plays and refresh the published KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.cleaning import clean_plays
from playtally.plans.publish import publish_stale_days
from playtally.schemas import PLAYS, SONGS
from playtally.sources.lake import LakeLayout
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ItemWriter, ServingTable
from playtally.sources.song_store import read_song_labels
from playtally.streaming.micro_batches import start_foreach_batch


def start_cleaning_stream(
    raw_plays: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw plays and append them to the play store under `root`.

    Duplicates within a source file are removed even when they arrive in different batches.
    """
    lake = LakeLayout(root)
    store = PlayStore(raw_plays.sparkSession, lake.processed(PLAYS))

    def store_batch(batch: DataFrame, _: int) -> None:
        store.add(clean_plays(batch))

    return start_foreach_batch(
        raw_plays, lake.state("cleaning_stream"), store_batch, every
    )


def start_kpi_refresh(
    raw_plays: DataFrame,
    root: str,
    every: str | None = None,
    writer: ItemWriter | None = None,
) -> StreamingQuery:
    """Store plays like `start_cleaning_stream`, and publish KPIs for every day a batch affects, however old.

    The processed songs are reloaded for each batch, so catalogue changes take effect without a restart.
    If `writer` is given, it receives the changed items.
    """
    spark = raw_plays.sparkSession
    lake = LakeLayout(root)
    store = PlayStore(spark, lake.processed(PLAYS))
    serving = ServingTable(spark, lake.serving(), writer)

    def store_and_publish(batch: DataFrame, _: int) -> None:
        affected_days = store.add(clean_plays(batch))
        publish_stale_days(
            serving,
            store,
            read_song_labels(spark, lake.processed(SONGS)),
            affected_days,
        )

    return start_foreach_batch(
        raw_plays, lake.state("kpi_stream"), store_and_publish, every
    )
