"""Audience reports covering demographics, engagement and retention.

Plays are pre-aggregated to a few rows per listener and day before any join or window keyed on the
listener, so a shared account with a large fraction of all plays does not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    time_bucket,
    week_start,
)
from playtally.operators.enrichment import PLAY_DURATION_MS, join_song_attributes
from playtally.operators.kpis import with_time_per_listener
from playtally.operators.ranking import top_k_per_group
from playtally.operators.sequences import SESSION_GAP_SECONDS, number_sessions
from playtally.scratch import materialize

UNKNOWN_COUNTRY = "unknown"
UNKNOWN_AGE = -1
MAX_PLAUSIBLE_AGE = 119


def compute_time_per_user(plays: DataFrame) -> DataFrame:
    """Compute the daily mean, median and maximum listening time per listener, across all genres.

    The median is exact and computed from a histogram of play counts, which stays small at any scale.
    """
    histogram = (
        plays.groupBy("day", "user_id")
        .agg((F.count("*") * PLAY_DURATION_MS).alias("time_ms"))
        .groupBy("day", "time_ms")
        .agg(F.count("*").alias("users"))
    )
    listener_count = F.sum("users")
    total_time_ms = F.sum(F.col("time_ms") * F.col("users"))
    return histogram.groupBy("day").agg(
        listener_count.alias("listeners"),
        total_time_ms.alias("total_listening_time_ms"),
        (total_time_ms / listener_count).alias("avg_time_per_user_ms"),
        F.percentile("time_ms", 0.5, F.col("users")).alias("median_time_per_user_ms"),
        F.max("time_ms").alias("max_time_per_user_ms"),
    )


def aggregate_by_country_and_age(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate daily plays, listeners and listening time by country and ten-year age bucket."""
    age = F.col("user_age")
    age_bucket = F.when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10).otherwise(
        UNKNOWN_AGE
    )
    totals = (
        plays.groupBy("day", "user_id")
        .count()
        .join(users, "user_id", "left")
        .groupBy("day", _country_or_unknown(), age_bucket.alias("age_decade"))
        .agg(
            F.sum("count").alias("listen_count"), F.count("*").alias("unique_listeners")
        )
        .withColumn("total_listening_time_ms", F.col("listen_count") * PLAY_DURATION_MS)
    )
    return with_time_per_listener(totals)


def top_genres_by_country(
    plays: DataFrame, songs: DataFrame, users: DataFrame, size: int = 5
) -> DataFrame:
    """Return the most played genres per country and week. `lift` is the country share divided by the global share."""

    def sum_weekly_plays(*partition_keys: str) -> Column:
        return F.sum("plays").over(Window.partitionBy("week_start", *partition_keys))

    share = F.col("plays") / sum_weekly_plays("user_country")
    shares = (
        join_song_attributes(plays, songs)
        .groupBy(week_start("day").alias("week_start"), "user_id", "track_genre")
        .count()
        .join(users, "user_id", "left")
        .groupBy("week_start", _country_or_unknown(), "track_genre")
        .agg(F.sum("count").alias("plays"))
        .repartition("week_start")
        .withColumns(
            {
                "share": share,
                "lift": share / (sum_weekly_plays("track_genre") / sum_weekly_plays()),
            }
        )
    )
    ranked = top_k_per_group(
        shares,
        ["week_start", "user_country"],
        "plays DESC, track_genre",
        size,
        "genre_rank",
    )
    return ranked.select(
        "week_start",
        "user_country",
        "track_genre",
        "genre_rank",
        "plays",
        "share",
        "lift",
    )


def profiles(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Build one profile per listener: activity, distinct counts, top genre and track, and account details."""

    def most_played(column: str) -> Column:
        return F.min(F.struct(-F.col("plays"), column))[column]

    per_track = materialize(
        plays.groupBy("user_id", "track_id").agg(
            *_play_span_aggregates(), F.collect_set("day").alias("days")
        )
    )
    activity = per_track.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count("*").alias("distinct_tracks"),
        F.min("first").alias("first_listen"),
        F.max("last").alias("last_listen"),
        most_played("track_id").alias("top_track_id"),
    )
    user_days = per_track.select("user_id", F.explode("days").alias("day"))
    per_genre = (
        join_song_attributes(per_track, songs)
        .groupBy("user_id", "track_genre")
        .agg(F.sum("plays").alias("plays"))
    )
    genre_stats = per_genre.groupBy("user_id").agg(
        F.count("*").alias("distinct_genres"),
        most_played("track_genre").alias("top_genre"),
    )
    return (
        activity.join(
            user_days.groupBy("user_id").agg(
                F.count_distinct("day").alias("active_days")
            ),
            "user_id",
        )
        .join(genre_stats, "user_id")
        .join(
            users.withColumn("user_id", F.col("user_id").cast("bigint")),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "plays",
            "active_days",
            "distinct_tracks",
            "distinct_genres",
            "first_listen",
            "last_listen",
            "top_genre",
            "top_track_id",
            "user_country",
            "account_age_days",
        )
    )


def sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each listener's plays into numbered sessions, splitting at inactivity gaps longer than `gap_seconds`."""
    session_key = ["user_id", "session_no"]
    daily_sessions = materialize(_sessionize_by_day(plays, gap_seconds))
    numbered = number_sessions(daily_sessions.drop("tracks"), gap_seconds)
    boundary_track_counts = (
        daily_sessions.select(
            "user_id", "session_start", F.explode("tracks").alias("track")
        )
        .join(numbered.filter("distinct_tracks IS NULL"), ["user_id", "session_start"])
        .groupBy(*session_key)
        .agg(F.count_distinct("track").alias("recounted"))
    )
    return (
        numbered.groupBy(*session_key)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.max("distinct_tracks").alias("distinct_tracks"),
            F.min_by("first_track_id", "session_start").alias("first_track_id"),
        )
        .join(boundary_track_counts, session_key, "left")
        .withColumn("distinct_tracks", F.coalesce("distinct_tracks", "recounted"))
        .drop("recounted")
    )


def _sessionize_by_day(plays: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize plays within each day. Sessions that may cross midnight keep a `tracks` array instead of a count."""
    window = Window.partitionBy("user_id", "day").orderBy("listen_time")
    within_gap = (
        micros_between(F.lag("listen_time").over(window), "listen_time")
        <= gap_seconds * MICROS_PER_SECOND
    )
    earliest_day = time_bucket(
        "session_start", SECONDS_PER_DAY, shift_seconds=gap_seconds
    )
    is_complete = earliest_day == time_bucket(
        "session_end", SECONDS_PER_DAY, shift_seconds=-gap_seconds
    )
    return (
        plays.dropna(subset=["user_id", "listen_time"])
        .withColumn("day", time_bucket("listen_time", SECONDS_PER_DAY))
        .withColumn(
            "opened_at", F.when(within_gap, None).otherwise(F.col("listen_time"))
        )
        .withColumn("session_start", F.max("opened_at").over(window))
        .groupBy("user_id", "day", "session_start")
        .agg(
            F.max("listen_time").alias("session_end"),
            F.count("*").alias("plays"),
            F.min(F.struct("listen_time", "track_id"))["track_id"].alias(
                "first_track_id"
            ),
            F.collect_set(F.struct("track_id")).alias("tracks"),
        )
        .withColumn(
            "distinct_tracks", F.when(is_complete, F.size("tracks").cast("long"))
        )
        .withColumn("tracks", F.when(~is_complete, F.col("tracks")))
        .drop("day")
    )


def count_active_listeners(plays: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active listeners, plus new listeners, for each day with plays.

    On any day, a listener is attributed only to their most recent active day. This turns the distinct
    counts into sums, so aggregates rather than individual listeners are exploded across the 28 days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(28)
    )

    def count_active_within(days: int) -> Column:
        return F.sum(F.when(F.col("days_ago") < days, F.col("count")))

    return (
        plays.select("user_id", "day")
        .distinct()
        .select(
            "day",
            days_covered.alias("days_covered"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_covered", "is_first")
        .count()
        .withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy(F.date_add("day", "days_ago").alias("day"))
        .agg(
            *[
                count_active_within(days).alias(f"active_{days}d")
                for days in (1, 7, 28)
            ],
            F.sum(
                F.when(F.expr("is_first AND days_ago = 0"), F.col("count")).otherwise(0)
            ).alias("new_listeners"),
        )
        .filter(F.col("active_1d").isNotNull())
        .withColumn("stickiness", F.col("active_1d") / F.col("active_28d"))
    )


def compute_cohort_retention(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in its sign-up week and each later week."""
    user_cohorts = users.select(
        "user_id", week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        plays.select("user_id", week_start("day").alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since_signup"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "weeks_since_signup", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def _country_or_unknown() -> Column:
    return F.coalesce("user_country", F.lit(UNKNOWN_COUNTRY)).alias("user_country")


def _play_span_aggregates() -> list[Column]:
    return [
        F.min("listen_time").alias("first"),
        F.max("listen_time").alias("last"),
        F.count("*").alias("plays"),
    ]
