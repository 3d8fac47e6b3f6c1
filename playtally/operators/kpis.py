"""The six daily genre KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.enrichment import enrich_plays, track_counts
from playtally.operators.ranking import (
    rank_large_groups,
    rank_within_groups,
    top_k_per_group,
)
from playtally.scratch import materialize

GENRE_DAY = ("day", "track_genre")

# KPIs with a single value per day and genre. Each name matches its column name.
GENRE_METRICS = (
    "listen_count",
    "unique_listeners",
    "total_listening_time_ms",
    "avg_listening_time_ms",
)
TOP_SONGS = "top_3_songs"
TOP_GENRES = "top_5_genres"
KPI_TYPES = (*GENRE_METRICS, TOP_SONGS, TOP_GENRES)

SONGS_PER_GENRE = 3
GENRES_PER_DAY = 5

# Titles are much larger than counts, so pack this many consecutive daily counts into one row to reduce shuffle size.
DAYS_PER_ROW = 16


def compute_listening_metrics(
    enriched_plays: DataFrame, group_cols: Sequence[str] = GENRE_DAY
) -> DataFrame:
    """Compute play count, exact distinct listeners, total listening time and time per listener for each group.

    The distinct count shuffles by group and user, so a skewed genre is distributed across all tasks.
    """
    totals = enriched_plays.groupBy(*group_cols).agg(
        F.count("*").alias("listen_count"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.sum("duration_ms").alias("total_listening_time_ms"),
    )
    return with_time_per_listener(totals)


def with_time_per_listener(totals: DataFrame) -> DataFrame:
    """Add `avg_listening_time_ms`, averaged per distinct listener rather than per play."""
    return totals.withColumn(
        "avg_listening_time_ms",
        F.try_divide("total_listening_time_ms", "unique_listeners"),
    )


def count_plays_by_song(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per day, genre and title. Tracks with the same title and genre are counted together."""
    return sum_plays_by_title(track_counts(plays, songs, "day"))


def sum_plays_by_title(partial_counts: DataFrame) -> DataFrame:
    """Sum the partial counts in the `plays` column into a `play_count` per day, genre and title."""
    with_offsets = partial_counts.withColumn(
        "place", F.coalesce(F.pmod(F.unix_date("day"), DAYS_PER_ROW), F.lit(0))
    )
    daily_sums = F.array(
        *[
            F.expr(f"sum(if(place = {offset}, plays, NULL))")
            for offset in range(DAYS_PER_ROW)
        ]
    )
    return (
        with_offsets.groupBy(
            F.date_sub("day", "place").alias("first_day"), "track_genre", "track_name"
        )
        .agg(daily_sums.alias("sums"))
        .select("*", F.posexplode("sums").alias("place", "play_count"))
        .filter("play_count IS NOT NULL")
        .select(
            F.date_add("first_day", "place").alias("day"),
            "track_genre",
            "track_name",
            "play_count",
        )
    )


def count_plays_by_genre(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per day and genre."""
    return (
        track_counts(plays, songs, "day")
        .groupBy(*GENRE_DAY)
        .agg(F.sum("plays").alias("genre_count"))
    )


def rank_songs(song_counts: DataFrame) -> DataFrame:
    """Rank all titles within each day and genre by descending play count, breaking ties by name."""
    return rank_large_groups(song_counts, GENRE_DAY, "play_count", "track_name")


def rank_genres(genre_counts: DataFrame) -> DataFrame:
    """Rank genres within each day by descending play count, breaking ties by name."""
    return rank_within_groups(genre_counts, ["day"], "genre_count DESC, track_genre")


def get_top_songs(song_counts: DataFrame, k: int = SONGS_PER_GENRE) -> DataFrame:
    """Return the `k` most played titles per day and genre, breaking ties by name."""
    return top_k_per_group(
        song_counts, GENRE_DAY, "play_count DESC, track_name", k
    ).drop("rank")


def get_top_genres(genre_counts: DataFrame, k: int = GENRES_PER_DAY) -> DataFrame:
    """Return the `k` most played genres per day."""
    return rank_genres(genre_counts).filter(F.col("rank") <= k).drop("rank")


def compute_daily_kpis(plays: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Compute all six KPIs, keyed by name, from plays with a `day` column. Five of them share one aggregation."""
    metrics = materialize(compute_listening_metrics(enrich_plays(plays, songs)))
    kpis = {name: metrics.select(*GENRE_DAY, name) for name in GENRE_METRICS}
    kpis[TOP_SONGS] = get_top_songs(count_plays_by_song(plays, songs))
    kpis[TOP_GENRES] = get_top_genres(
        metrics.select(*GENRE_DAY, F.col("listen_count").alias("genre_count"))
    )
    return kpis
