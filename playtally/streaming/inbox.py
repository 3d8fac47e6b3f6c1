"""Streaming inbox ingestion: store, publish and archive incoming play files, once per file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally import storage
from playtally.operators.inbox import OLDEST_FIRST
from playtally.plans.ingest import run_ingest
from playtally.schemas import SONGS, USERS
from playtally.scratch import new_scratch_path
from playtally.sources.lake import LakeLayout
from playtally.sources.serving_table import ItemWriter
from playtally.streaming.micro_batches import start_foreach_batch


def start_inbox_ingestion(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    writer: ItemWriter | None = None,
) -> StreamingQuery:
    """Ingest the first valid file of each name that arrives under `root`, oldest first, breaking ties by object key.

    Spark's file source ignores names that start with `_` or `.`, and never reports a path twice, so it would miss a
    file that is fixed in place. The stream therefore acts only as a timer: each trigger compares the inbox with the
    ingest journal until nothing is left to load. The journal is the only state, so streaming and scheduled ingests
    can alternate. Songs and users are refreshed if their raw data exists; until then all genres are unknown.
    """
    if files_per_batch is not None and files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")

    def ingest_pending_files(_: DataFrame, __: int) -> None:
        dimensions = [
            dataset
            for dataset in (SONGS, USERS)
            if storage.exists(spark, LakeLayout(root).raw(dataset))
        ]
        while True:
            archived_count = run_ingest(
                spark,
                root,
                dimensions=dimensions,
                prefer=OLDEST_FIRST,
                max_files=files_per_batch,
                writer=writer,
            )
            if files_per_batch is None or archived_count < files_per_batch:
                return

    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        rate_stream, new_scratch_path(spark, "ticks"), ingest_pending_files, every
    )
