"""Artificial streaming detection: flag accounts whose activity is unlikely to come from one person."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import SECONDS_PER_HOUR, hour_of_day
from playtally.operators.enrichment import with_duration_fallback, join_song_attributes
from playtally.operators.kpis import GENRE_DAY
from playtally.schemas import PLAY_KEY

REASONS = ("looping", "sleepless", "overlapping")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging an account's daily activity as suspect."""

    loop_plays: int = 30
    loop_share: float = 0.5
    active_hours: int = 18
    music_hours: float = 24


def suspect_days(
    plays: DataFrame, songs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per account and day, with the most played track and a flag for each detection rule.

    `looping`: one track reaches both the play count and play share thresholds. `sleepless`: plays start in
    nearly every hour. `overlapping`: the total duration played exceeds the length of the day. Duplicate
    plays are counted once.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("listen_time"))
    per_track = (
        plays.select(*PLAY_KEY, "day")
        .repartition("user_id", "day", "track_id")
        .distinct()
        .groupBy("user_id", "day", "track_id")
        .agg(F.count("*").alias("plays"), F.bit_or(hour_bit).alias("hours"))
    )
    total, max_plays = F.sum("plays"), F.max("plays")
    music_hours = F.sum(F.col("plays") * F.col("duration_ms")) / (
        1000 * SECONDS_PER_HOUR
    )
    return (
        with_duration_fallback(
            join_song_attributes(per_track, songs, "duration_ms", skewed_like=plays)
        )
        .groupBy("user_id", "day")
        .agg(
            total.alias("plays"),
            F.max(F.struct("plays", "track_id", "track_name")).alias("top"),
            (
                (max_plays >= thresholds.loop_plays)
                & (max_plays >= thresholds.loop_share * total)
            ).alias("looping"),
            (F.bit_count(F.bit_or("hours")) >= thresholds.active_hours).alias(
                "sleepless"
            ),
            (music_hours > thresholds.music_hours).alias("overlapping"),
        )
    )


def flag_accounts(
    plays: DataFrame, songs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per account with plays, showing whether it is flagged and the supporting metrics.

    `suspect_plays` counts the plays on its suspect days, an upper bound on how much it inflates the KPIs.
    `peak_track_id` is the track it played most on a single day, which is the one looping would boost in the charts.
    """
    is_suspect = F.greatest(*REASONS)
    peak_track = F.max("top")
    return (
        suspect_days(plays, songs, thresholds)
        .groupBy("user_id")
        .agg(
            F.bool_or(is_suspect).alias("flagged"),
            F.concat_ws(
                ",", *[F.when(F.bool_or(reason), reason) for reason in REASONS]
            ).alias("reasons"),
            F.count("*").alias("active_days"),
            F.count_if(is_suspect).alias("suspect_days"),
            F.sum("plays").alias("plays"),
            F.sum(F.when(is_suspect, F.col("plays")).otherwise(0)).alias(
                "suspect_plays"
            ),
            peak_track["track_id"].alias("peak_track_id"),
            peak_track["track_name"].alias("peak_track_name"),
            peak_track["plays"].alias("peak_track_plays"),
        )
    )


def compute_organic_metrics(
    plays: DataFrame, songs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count plays and listeners per day and genre, both as published and excluding accounts flagged on that day."""
    flagged_days = suspect_days(plays, songs, thresholds).filter(F.greatest(*REASONS))
    organic_count = F.when(F.col("suspect").isNull(), F.col("count")).otherwise(0)
    return (
        join_song_attributes(plays, songs)
        .groupBy(*GENRE_DAY, "user_id")
        .count()
        .join(
            flagged_days.select("user_id", "day", F.lit(True).alias("suspect")),
            ["user_id", "day"],
            "left",
        )
        .groupBy(*GENRE_DAY)
        .agg(
            F.sum("count").alias("listen_count"),
            F.sum(organic_count).alias("organic_listen_count"),
            F.count("*").alias("unique_listeners"),
            F.count_if(organic_count > 0).alias("organic_listeners"),
            (F.sum(F.col("count") - organic_count) / F.sum("count")).alias(
                "suspect_share"
            ),
        )
    )
