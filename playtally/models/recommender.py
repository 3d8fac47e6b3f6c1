"""Recommend unplayed tracks from the track communities that a user listens to."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.models.communities import track_communities
from playtally.operators.joins import lookup
from playtally.operators.ranking import rank_large_groups, top_k_per_group
from playtally.scratch import materialize
from playtally.session import sort_for_shuffle_compression, get_shuffle_partitions

# Id of the chart that ranks all tracks. A community's chart id is the hash of its community id.
OVERALL_CHART_ID = 0

PARTS_PER_TRACK = 4

# Number of top ranks per chart whose listener counts are used to prune candidates.
# The count at the last of these ranks is an upper bound for all lower-ranked tracks.
TOP_RANKS = 64


def recommend_tracks(
    plays: DataFrame, k: int = 10, prior_tracks: float = 10.0
) -> DataFrame:
    """Return the `k` unplayed tracks each user is most likely to play next, with that probability as `score`.

    This is a mixture model. A user picks a community in proportion to how many of its tracks they have played,
    then a track by its share of the community's listeners. Scores are smoothed towards overall popularity with a
    pseudo-count of `prior_tracks`. The ranking within a community is the same for all users, so a user's best `k`
    are the first `k` unplayed tracks in its chart. This gives the model's exact top `k` without scoring every
    user-track pair.
    """
    user_tracks = materialize(_distinct_user_tracks(plays))
    num_user_tracks = user_tracks.count()
    charts = _build_charts(user_tracks, track_communities(plays))

    def compute_affinity(listeners: Column) -> Column:
        is_overall = F.col("chart") == OVERALL_CHART_ID
        chart_affinity = F.when(is_overall, prior_tracks).otherwise(F.col("heard")) * (
            listeners / F.col("total")
        )
        return chart_affinity + F.when(is_overall, 0.0).otherwise(
            prior_tracks * listeners / num_user_tracks
        )

    candidates = materialize(
        _generate_candidates(
            _build_user_profiles(user_tracks, charts, k), charts, compute_affinity, k
        )
    )
    scored = (
        lookup(candidates, charts, ["chart", "place"], "inner")
        .select(
            "user_id",
            "all_heard",
            "track_id",
            compute_affinity(F.col("listeners")).alias("affinity"),
        )
        .repartition("user_id")
        .groupBy("user_id", "all_heard", "track_id")
        .agg(F.max("affinity").alias("affinity"))
    )
    top_k = top_k_per_group(
        scored, ["user_id"], "affinity DESC, track_id", k, "rec_rank"
    )
    score = (F.col("affinity") / (F.col("all_heard") + prior_tracks)).alias("score")
    return top_k.select("user_id", "rec_rank", "track_id", score)


def _distinct_user_tracks(plays: DataFrame) -> DataFrame:
    """Return distinct user-track pairs, sorted by track within partitions. Salting limits skew from popular tracks."""
    return (
        sort_for_shuffle_compression(plays.select("user_id", "track_id"), "track_id")
        .withColumn("part", F.pmod(F.hash("user_id"), F.lit(PARTS_PER_TRACK)))
        .repartition("track_id", "part")
        .distinct()
        .drop("part")
        .sortWithinPartitions("track_id")
    )


def _build_user_profiles(
    user_tracks: DataFrame, charts: DataFrame, k: int
) -> DataFrame:
    """For each user and chart, count the played tracks (`heard`) and list the first `k` unplayed ranks (`places`)."""
    entries = charts.select("track_id", "chart", "place")
    sorted_user_tracks = sort_for_shuffle_compression(
        user_tracks.filter("user_id IS NOT NULL"), "track_id"
    )
    unplayed_ranks = F.array_except(
        F.sequence(F.lit(1), F.count("*") + k), F.collect_list("place")
    )
    return (
        lookup(
            sorted_user_tracks, entries, "track_id", "inner", skewed_like=user_tracks
        )
        .repartition(get_shuffle_partitions(user_tracks.sparkSession), "user_id")
        .groupBy("user_id", "chart")
        .agg(
            F.count("*").alias("heard"),
            F.slice(unplayed_ranks, 1, k).cast("array<int>").alias("places"),
        )
    )


def _generate_candidates(
    profiles: DataFrame, charts: DataFrame, score_fn: Callable[[Column], Column], k: int
) -> DataFrame:
    """Return a row per unplayed rank (`place`), pruning those that `k` other tracks are guaranteed to outscore."""
    top_counts = F.sort_array(F.collect_list("listeners"), asc=False).alias("leading")
    chart_stats = materialize(
        charts.filter(F.col("place") <= TOP_RANKS)
        .groupBy("chart", "total")
        .agg(top_counts)
    )
    user_window = Window.partitionBy("user_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Exclude the overall chart to avoid double counting: it is the only chart that overlaps with others.
    exact_score = F.when(
        (F.col("place") <= TOP_RANKS) & (F.col("chart") != OVERALL_CHART_ID),
        F.col("ceiling"),
    )

    def with_upper_bound(rank: Column) -> Column:
        upper_bound = score_fn(
            F.try_element_at("leading", F.least(rank, F.lit(TOP_RANKS)))
        )
        return F.struct(rank.alias("place"), upper_bound.alias("ceiling"))

    return (
        lookup(
            profiles,
            chart_stats,
            "chart",
            "inner",
            skewed_like=charts,
            weight="listeners",
        )
        .withColumn(
            "floor", score_fn(F.try_element_at("leading", F.array_max("places")))
        )
        .select(
            "user_id",
            "chart",
            "heard",
            "floor",
            F.transform("places", with_upper_bound).alias("places"),
        )
        .withColumns(
            {
                "floor": F.max("floor").over(user_window),
                "all_heard": F.max("heard").over(user_window),
            }
        )
        .selectExpr(
            "* EXCEPT (places)",
            "inline(filter(places, each -> each.ceiling >= coalesce(floor, 0)))",
        )
        .withColumn(
            "floor",
            F.nth_value(exact_score, k).over(user_window.orderBy(exact_score.desc())),
        )
        .filter("ceiling >= coalesce(floor, 0)")
        .select("user_id", "all_heard", "chart", "heard", "place")
    )


def _build_charts(user_tracks: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank tracks by `listeners`, overall and per community. `place` is the rank and `total` is the chart's sum."""
    entries = materialize(
        user_tracks.groupBy("track_id")
        .agg(F.count("*").alias("listeners"))
        .join(
            communities.select("track_id", F.xxhash64("community_id").alias("scene")),
            "track_id",
            "left",
        )
        .select(
            "track_id",
            "listeners",
            F.explode(F.array(F.lit(OVERALL_CHART_ID), "scene")).alias("chart"),
        )
        .filter(F.col("chart").isNotNull())
    )
    totals = entries.groupBy("chart").agg(F.sum("listeners").alias("total"))
    with_totals = lookup(entries, totals, "chart", "inner")
    return materialize(
        rank_large_groups(with_totals, ["chart"], "listeners", "track_id", "place")
    )
