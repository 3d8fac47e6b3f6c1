"""Allocation of monthly revenue shares to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import artist_names
from playtally.operators.joins import lookup
from playtally.schemas import PLAY_KEY
from playtally.scratch import materialize


def compute_artist_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's monthly revenue share under the pro-rata and user-centric payout models.

    `pro_rata_share` weights all plays equally. `user_centric_share` weights all listeners equally, so an
    account that loops a track allocates no more than its own subscription fee. Plays are deduplicated and
    split evenly among a song's artists. Plays of songs without artists are excluded.
    """
    credits = materialize(
        songs.select("track_id", artist_names("artists").alias("artists")).filter(
            "size(artists) > 0"
        )
    )
    play_counts = (
        plays.select(F.trunc("day", "month").alias("month"), *PLAY_KEY)
        .distinct()
        .groupBy("month", "user_id", "track_id")
        .agg(F.count("*").alias("plays"))
    )
    eligible = materialize(
        lookup(
            play_counts,
            credits.select("track_id"),
            "track_id",
            "left_semi",
            skewed_like=plays,
        )
    )
    user_totals = materialize(
        eligible.groupBy("month", "user_id").agg(F.sum("plays").alias("own_plays"))
    )
    # Small enough to broadcast: one row per calendar month.
    totals = F.broadcast(
        user_totals.groupBy("month").agg(
            F.sum("own_plays").alias("all"), F.count("*").alias("fees")
        )
    )
    return (
        lookup(eligible, user_totals, ["month", "user_id"], "inner")
        .groupBy("month", "track_id")
        .agg(F.sum("plays").alias("plays"), F.expr("sum(plays / own_plays) AS earned"))
        .join(credits, "track_id")
        .selectExpr("*", "size(artists) AS sharers", "explode(artists) AS artist")
        .groupBy("month", "artist")
        .agg(
            F.expr("sum(plays / sharers) AS credited_plays"),
            F.expr("sum(earned / sharers) AS earned"),
        )
        .join(totals, "month")
        .select(
            "month",
            "artist",
            "credited_plays",
            (F.col("credited_plays") / F.col("all")).alias("pro_rata_share"),
            (F.col("earned") / F.col("fees")).alias("user_centric_share"),
        )
    )
