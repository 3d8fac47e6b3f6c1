"""Play sequencing and sessionization that avoid sorting a listener's full history in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import MICROS_PER_SECOND, micros_between, time_bucket
from playtally.schemas import PLAY_KEY

SESSION_GAP_SECONDS = 1_800

# A time bucket spans at least N lookahead horizons, so at most one in N plays is sorted twice.
HORIZONS_PER_TIME_BUCKET = 4
MIN_TIME_BUCKET_SECONDS = 1_800


def with_following_plays(
    plays: DataFrame, horizon_seconds: int, num_following: int = 1
) -> DataFrame:
    """Deduplicate plays and add each listener's next plays as struct columns `next_1`, `next_2` and so on.

    Each struct contains `track_id` and `gap_micros`, and is null unless that play starts within the horizon.
    Plays are sorted per listener and time bucket, with each bucket overlapping the start of the next.
    Duplicates are adjacent in that order, so removing them needs no extra shuffle.
    """
    bucket_seconds = max(
        HORIZONS_PER_TIME_BUCKET * horizon_seconds, MIN_TIME_BUCKET_SECONDS
    )
    event_bucket = time_bucket("listen_time", bucket_seconds)
    first_overlapping_bucket = time_bucket(
        "listen_time", bucket_seconds, shift_seconds=horizon_seconds
    )
    over_clause = "OVER (PARTITION BY user_id, stretch ORDER BY listen_time, track_id)"
    is_duplicate = f"lag(listen_time) {over_clause} <=> listen_time AND lag(track_id) {over_clause} <=> track_id"

    def build_next_play(offset: int) -> Column:
        gap_expr = f"unix_micros(lead(listen_time, {offset}) {over_clause}) - unix_micros(listen_time)"
        play_expr = f"struct(lead(track_id, {offset}) {over_clause} AS track_id, {gap_expr} AS gap_micros)"
        return F.expr(
            f"if({gap_expr} <= {horizon_seconds * MICROS_PER_SECOND}, {play_expr}, NULL)"
        )

    return (
        plays.select(*PLAY_KEY)
        .withColumn(
            "stretch", F.explode(F.sequence(first_overlapping_bucket, event_bucket))
        )
        .withColumn("is_repeat", F.expr(is_duplicate))
        .filter("NOT is_repeat")
        .withColumns(
            {
                f"next_{offset}": build_next_play(offset)
                for offset in range(1, num_following + 1)
            }
        )
        .filter(F.col("stretch") == event_bucket)
        .drop("stretch", "is_repeat")
    )


def transitions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row each time a listener moves directly from `track_id` to a different `next_track_id`."""
    with_next_play = with_following_plays(plays, gap_seconds)
    pairs = with_next_play.select(
        "user_id", "track_id", F.col("next_1.track_id").alias("next_track_id")
    )
    return pairs.filter("track_id != next_track_id")


def aggregate_slot_spans(plays: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate plays into one time span per listener and `slot`, a time bucket of `gap_seconds`.

    No gap within a slot is long enough to end a session, so sessionization can use spans instead of plays.
    The number of spans per listener and day is bounded regardless of play volume.
    """
    return plays.groupBy(
        "user_id", time_bucket("listen_time", gap_seconds).alias("slot")
    ).agg(
        F.min("listen_time").alias("session_start"),
        F.max("listen_time").alias("session_end"),
        F.count("*").alias("plays"),
    )


def number_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add a 1-based `session_no` per listener. Spans that overlap or are within `gap_seconds` share a session."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, "session_start")
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window).cast("int"))
        .drop("opens")
    )
