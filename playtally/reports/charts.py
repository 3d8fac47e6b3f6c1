"""Charts and scorecards for tracks and artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import MICROS_PER_SECOND, event_day, week_start
from playtally.functions.text import artist_names
from playtally.operators.enrichment import fill_unknowns
from playtally.operators.joins import lookup
from playtally.operators.ranking import top_k_per_group
from playtally.operators.sequences import transitions, with_following_plays
from playtally.scratch import materialize
from playtally.session import fits_broadcast

SKIP_THRESHOLD_SECONDS = 30


def build_weekly_chart(
    plays: DataFrame, songs: DataFrame, size: int = 100
) -> DataFrame:
    """Rank each week's most played tracks, with the previous week's position and the number of weeks on the chart.

    Ranking needs only per-track play counts, so distinct listeners are counted only for the top tracks.
    """
    weekly_plays = plays.withColumn("week_start", week_start("day"))
    counts = weekly_plays.groupBy("week_start", "track_id").agg(
        F.count("*").alias("plays")
    )
    ranked = materialize(
        top_k_per_group(
            counts, ["week_start"], "plays DESC, track_id", size, "chart_position"
        )
    )
    chart = (
        lookup(weekly_plays, ranked, ["week_start", "track_id"], "inner")
        .groupBy(*ranked.columns)
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    track_window = Window.partitionBy("track_id").orderBy(F.unix_date("week_start"))
    return fill_unknowns(chart.join(songs, "track_id", "left")).select(
        "week_start",
        "track_id",
        "chart_position",
        "track_name",
        "plays",
        "listeners",
        F.max("chart_position")
        .over(track_window.rangeBetween(-7, -7))
        .alias("previous_position"),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def trending_tracks(plays: DataFrame, size: int = 20) -> DataFrame:
    """Return each day's top tracks by listener growth relative to their daily average over the previous 7 days.

    The average uses add-one smoothing to avoid infinite growth for tracks with no prior listeners.
    """
    prior_week_window = (
        Window.partitionBy("track_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    )
    daily_listeners = (
        plays.groupBy("day", "track_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
        .withColumn(
            "prior_listeners",
            F.coalesce(F.sum("listeners").over(prior_week_window), F.lit(0)),
        )
        .withColumn("growth", 7 * F.col("listeners") / (F.col("prior_listeners") + 7))
    )
    ranked = top_k_per_group(
        daily_listeners,
        ["day"],
        "growth DESC, listeners DESC, track_id",
        size,
        "trend_rank",
    )
    return ranked.select(
        "day", "track_id", "trend_rank", "listeners", "prior_listeners", "growth"
    )


def top_artists(plays: DataFrame, songs: DataFrame, size: int = 10) -> DataFrame:
    """Rank each day's most played artists. Every artist on a collaboration gets full credit for the play.

    Ranking needs only per-track play counts, so distinct listeners are counted only for the top artists.
    Their tracks are usually few enough to broadcast, which avoids shuffling the plays for the join.
    """
    track_artists = materialize(
        songs.select("track_id", F.explode(artist_names("artists")).alias("artist"))
    )
    totals = (
        plays.groupBy("day", "track_id")
        .count()
        .join(track_artists, "track_id")
        .groupBy("day", "artist")
        .agg(F.sum("count").alias("plays"), F.count("*").alias("tracks"))
    )
    ranked = materialize(
        top_k_per_group(totals, ["day"], "plays DESC, artist", size, "artist_rank")
    )
    if not fits_broadcast(track_artists):
        track_artists = materialize(track_artists.join(ranked, "artist", "left_semi"))
    return (
        lookup(
            lookup(plays, track_artists, "track_id", "inner"),
            ranked,
            ["day", "artist"],
            "inner",
        )
        .groupBy(*ranked.columns)
        .agg(F.count_distinct("user_id").alias("listeners"))
        .select("day", "artist", "artist_rank", "plays", "listeners", "tracks")
    )


def compute_song_performance(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a scorecard from deduplicated plays for every catalogue song, including those with no plays.

    A play is a skip if the listener's next play starts less than 30 seconds later. A returning listener
    is one who played the song on more than one day.
    """
    is_skip = F.col("next_1.gap_micros") < SKIP_THRESHOLD_SECONDS * MICROS_PER_SECOND
    per_listener = (
        with_following_plays(plays, SKIP_THRESHOLD_SECONDS)
        .groupBy("track_id", "user_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(is_skip).alias("skips"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
    )
    per_track = per_listener.groupBy("track_id").agg(
        F.sum("plays").alias("plays"),
        F.count("*").alias("listeners"),
        F.count_if(event_day("first_listen") != event_day("last_listen")).alias(
            "returning_listeners"
        ),
        F.sum("skips").alias("skips"),
        (F.sum("skips") / F.sum("plays")).alias("skip_rate"),
        F.min("first_listen").alias("first_listen"),
        F.max("last_listen").alias("last_listen"),
    )
    scorecards = songs.select("track_id", "track_name").join(
        per_track, "track_id", "left"
    )
    return scorecards.fillna(0, ["plays", "listeners", "returning_listeners", "skips"])


def count_track_transitions(plays: DataFrame) -> DataFrame:
    """Compute the count, distinct listeners and probability of each direct track-to-track transition."""
    pairs = materialize(
        transitions(plays)
        .repartition("track_id", "next_track_id")
        .groupBy("track_id", "next_track_id")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .sortWithinPartitions("track_id")
    )
    outgoing_totals = pairs.groupBy("track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    with_totals = lookup(pairs, outgoing_totals, "track_id", "inner")
    return with_totals.select(
        *pairs.columns, (F.col("transitions") / F.col("leaving")).alias("probability")
    )
