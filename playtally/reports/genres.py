"""Genre reports that supplement the six published KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import enclosing_periods, hour_of_day, week_start
from playtally.operators.catalog import join_history_as_of
from playtally.operators.enrichment import (
    PLAY_DURATION_MS,
    enrich_with_catalog_durations,
    fill_unknowns,
    track_counts,
    join_song_attributes,
)
from playtally.operators.kpis import (
    GENRE_DAY,
    count_plays_by_genre,
    rank_genres,
    with_time_per_listener,
)

# Sentinel for totals across all genres. Real genres are lowercase, so they cannot collide with it.
ALL_GENRES = "ALL"

PROFILE_FEATURES = ("danceability", "energy", "valence", "tempo", "popularity")

# Noise model for a genre's daily play count: plays occur in short bursts, and listener preferences drift.
PLAYS_PER_RUN = 4
WEEKLY_DRIFT = 0.1


def with_all_genres(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own genre and once with `ALL`."""
    return df.withColumn(
        "track_genre", F.explode(F.array("track_genre", F.lit(ALL_GENRES)))
    )


def compute_catalog_listening_time(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute daily listening time per genre from catalog durations, and count plays that use the fallback."""
    totals = (
        enrich_with_catalog_durations(plays, songs)
        .groupBy(*GENRE_DAY)
        .agg(
            F.count("*").alias("listen_count"),
            F.count_if("is_fallback").alias("fallback_plays"),
            F.sum("duration_ms").alias("total_listening_time_ms"),
            F.count_distinct("user_id").alias("unique_listeners"),
        )
    )
    return with_time_per_listener(totals).drop("unique_listeners")


def rollup_by_period(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Roll up genre KPIs by week and month, including all-genre totals. Distinct listener counts are exact."""
    plays_per_listener = (
        join_song_attributes(plays, songs)
        .select(enclosing_periods("day"), "track_genre", "user_id")
        .groupBy("period", "period_start", "track_genre", "user_id")
        .count()
    )
    totals = (
        with_all_genres(plays_per_listener)
        .groupBy("period", "period_start", "track_genre")
        .agg(
            F.sum("count").alias("listen_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
        )
        .withColumn("total_listening_time_ms", F.col("listen_count") * PLAY_DURATION_MS)
    )
    return with_time_per_listener(totals)


def compute_trends(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each genre's daily share, rank, day-over-day change and seven-day moving average.

    The window frames are date ranges, so days without plays count as 0.
    """
    count = F.col("genre_count")
    genre_window = Window.partitionBy("track_genre").orderBy(F.unix_date("day"))
    previous_day_count = F.coalesce(
        F.sum(count).over(genre_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return rank_genres(count_plays_by_genre(plays, songs)).select(
        *GENRE_DAY,
        count.alias("listen_count"),
        (count / F.sum(count).over(Window.partitionBy("day"))).alias("share"),
        F.col("rank").alias("genre_rank"),
        (count - previous_day_count).alias("day_change"),
        (F.sum(count).over(genre_window.rangeBetween(-6, 0)) / 7).alias("avg_7d"),
    )


def detect_volume_anomalies(
    plays: DataFrame, songs: DataFrame, weeks: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Compare each genre's daily play count with its median for the same weekday over the previous `weeks` weeks.

    `deviation` is the difference in expected standard deviations. When its magnitude exceeds `threshold`,
    `verdict` is `drop` (suggesting a missing delivery) or `spike` (suggesting a duplicate delivery). A genre is
    evaluated on every day with plays in any genre, provided it was played on most of the baseline days.
    """
    count = F.col("genre_count")
    baseline = F.col("usual_count")
    deviation = F.col("deviation")
    is_prior_week = F.col("weeks_on") > 0
    stddev = F.sqrt(PLAYS_PER_RUN * baseline + (WEEKLY_DRIFT * baseline) ** 2)
    return (
        count_plays_by_genre(plays, songs)
        .withColumn("weeks_on", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .groupBy(F.date_add("day", 7 * F.col("weeks_on")).alias("day"), "track_genre")
        .agg(
            F.sum(F.when(is_prior_week, 0).otherwise(count)).alias("listen_count"),
            F.median(F.when(is_prior_week, count)).alias("usual_count"),
            F.count_if(is_prior_week).alias("weeks_played"),
        )
        .withColumn("day_plays", F.sum("listen_count").over(Window.partitionBy("day")))
        .filter((F.col("day_plays") > 0) & (F.col("weeks_played") > weeks / 2))
        .select(
            *GENRE_DAY,
            "listen_count",
            baseline,
            ((F.col("listen_count") - baseline) / stddev).alias("deviation"),
        )
        .withColumn(
            "verdict",
            F.when(deviation > threshold, "spike")
            .when(deviation < -threshold, "drop")
            .otherwise("usual"),
        )
    )


def count_point_in_time_listens(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Count daily plays and listeners by each track's genre as of play time, which later loads do not change."""
    return (
        fill_unknowns(join_history_as_of(plays, history))
        .groupBy(*GENRE_DAY)
        .agg(
            F.count("*").alias("listen_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
        )
    )


def compute_audio_profile(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute average audio features per genre and week, weighted by play count."""

    def play_weighted_mean(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.sum(value * F.col("plays")) / F.sum(
            F.when(value.isNotNull(), F.col("plays"))
        )

    return (
        track_counts(
            plays,
            songs,
            week_start("day").alias("week_start"),
            *PROFILE_FEATURES,
            "explicit",
        )
        .groupBy("week_start", "track_genre")
        .agg(
            F.sum("plays").alias("plays"),
            *[
                play_weighted_mean(name).alias(f"avg_{name}")
                for name in PROFILE_FEATURES
            ],
            play_weighted_mean("explicit").alias("explicit_share"),
        )
    )


def aggregate_by_hour(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate each genre's plays and listeners by UTC weekday (Monday is 1) and hour."""
    weekday = (F.weekday("day") + 1).alias("weekday")
    hour = hour_of_day("listen_time").alias("hour_of_day")
    return (
        join_song_attributes(plays, songs)
        .groupBy("track_genre", weekday, hour)
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
        .withColumn(
            "genre_share",
            F.col("plays") / F.sum("plays").over(Window.partitionBy("track_genre")),
        )
    )
