"""Streaming sessionization of plays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.enrichment import select_plays_with_day
from playtally.operators.sequences import (
    SESSION_GAP_SECONDS,
    number_sessions,
    aggregate_slot_spans,
)
from playtally.scratch import materialize
from playtally.sources.keyed_table import KeyedTable
from playtally.streaming.micro_batches import (
    build_batch_date_filter,
    start_upsert_stream,
)

SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, plays bigint"


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_session_stream`."""
    return KeyedTable(
        spark, path, SCHEMA, ["user_id", "session_start"], order="session_start"
    )


def start_session_stream(
    plays: DataFrame,
    path: str,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch of processed plays into the stored sessions for its users and days.

    A late play may extend a session or merge two. Only sessions with new plays are written, and
    any sessions merged into them are deleted.
    """
    table = session_table(plays.sparkSession, path)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        new_spans = materialize(
            aggregate_slot_spans(select_plays_with_day(batch), gap_seconds).drop("slot")
        )
        # The margin is two gaps: a span lasts up to one gap and merges with sessions starting up to one gap later.
        date_filter = build_batch_date_filter(
            new_spans, "session_start", "session_end", margin_seconds=2 * gap_seconds
        )
        table.upsert(
            compute_session_changes(
                table.find(new_spans.select("user_id"), date_filter),
                new_spans,
                gap_seconds,
            )
        )

    return start_upsert_stream(plays, table, upsert_batch, every)


def compute_session_changes(
    sessions: DataFrame, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions created or updated by `new_spans`, plus tombstones for the sessions merged into them.

    A tombstone keeps its original `session_start` and is marked `deleted`.
    """
    spans = new_spans.withColumn("is_new", F.lit(True)).unionByName(
        sessions.withColumn("is_new", F.lit(False))
    )
    session_window = Window.partitionBy("user_id", "session_no")
    merged_columns = {
        "touched": F.max("is_new").over(session_window),
        "deleted": F.col("session_start") > F.min("session_start").over(session_window),
        "session_end": F.max("session_end").over(session_window),
        "plays": F.sum("plays").over(session_window),
    }
    return (
        number_sessions(spans, gap_seconds)
        .withColumns(merged_columns)
        .filter("touched AND NOT (is_new AND deleted)")
        .select(*sessions.columns, "deleted")
        .distinct()
    )
