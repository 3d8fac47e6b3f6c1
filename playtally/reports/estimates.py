"""Approximate metrics from fixed-size sketches, for cases where shuffling every listener is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import enclosing_periods, week_start
from playtally.operators.enrichment import (
    enrich_with_catalog_durations,
    join_song_attributes,
)
from playtally.operators.kpis import GENRE_DAY
from playtally.reports.genres import with_all_genres

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, and a standard error below 1%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001

# A frequent-items sketch with n counters overcounts by at most 2.7 / n of all plays.
COUNTERS_PER_HITTER = 10

# Each week's sketches are pre-merged in this many groups, so that no single task merges them all.
MERGE_LANES = 256


def build_listener_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the exact `listen_count` and a mergeable HyperLogLog `sketch` of listeners per day and genre."""
    sketch = F.hll_sketch_agg(F.col("user_id").cast("bigint"), SKETCH_BITS)
    return (
        join_song_attributes(plays, songs)
        .groupBy(*GENRE_DAY)
        .agg(F.count("*").alias("listen_count"), sketch.alias("sketch"))
    )


def estimate_daily_reach(sketches: DataFrame) -> DataFrame:
    """Return daily play counts and estimated listeners, per genre and across all genres."""
    return (
        with_all_genres(sketches)
        .groupBy(*GENRE_DAY)
        .agg(F.sum("listen_count").alias("listen_count"), _approx_listeners())
    )


def estimate_period_reach(sketches: DataFrame) -> DataFrame:
    """Return active days and estimated listeners per week and month, using only the daily sketches."""
    return (
        with_all_genres(sketches)
        .select("*", enclosing_periods("day"))
        .groupBy("period", "period_start", "track_genre")
        .agg(
            F.size(F.collect_set("day")).cast("bigint").alias("active_days"),
            _approx_listeners(),
        )
    )


def estimate_listening_quantiles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of weekly listening time per listener in each genre, using catalogue durations."""
    quantiles = F.percentile_approx(
        "time_ms", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        enrich_with_catalog_durations(plays, songs)
        .groupBy(week_start("day").alias("week_start"), "track_genre", "user_id")
        .agg(F.sum("duration_ms").alias("time_ms"))
        .groupBy("week_start", "track_genre")
        .agg(
            F.count("*").alias("listeners"),
            F.map_from_arrays(F.lit(list(QUANTILES)), quantiles).alias("times"),
        )
        .select("*", F.explode("times").alias("quantile", "listening_time_ms"))
        .select(
            "week_start", "track_genre", "quantile", "listeners", "listening_time_ms"
        )
    )


def find_heavy_hitters(plays: DataFrame, inverse_share: int = 1_000) -> DataFrame:
    """Find tracks with at least `1 / inverse_share` of their week's plays, in one pass that shuffles only sketches.

    `approx_plays` never underestimates, so there are no false negatives. It overestimates by at most a third
    of that threshold.
    """
    num_counters = COUNTERS_PER_HITTER * inverse_share
    return (
        plays.groupBy(
            week_start("day").alias("week_start"), F.spark_partition_id() % MERGE_LANES
        )
        .agg(
            F.count("*").alias("plays"),
            F.expr(f"approx_top_k_accumulate(track_id, {num_counters:d}) AS sketch"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("plays").alias("week_plays"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters:d}) AS sketch"),
        )
        .selectExpr(
            "week_start",
            "week_plays",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_share:d}))",
        )
        .filter(F.col("count") * inverse_share >= F.col("week_plays"))
        .selectExpr(
            "week_start", "item AS track_id", "week_plays", "count AS approx_plays"
        )
    )


def _approx_listeners() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listeners")
