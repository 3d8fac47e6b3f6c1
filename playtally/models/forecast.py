"""Forecast daily plays per genre."""

import datetime as dt
from collections.abc import Mapping
from statistics import fmean, median_high

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.kpis import count_plays_by_genre
from playtally.scratch import materialize

# A day that exceeds this multiple of the recent median volume is an outlier, such as a backfill.
SPIKE_FACTOR = 3
RECENT_DAYS = 28

# A weekday has no recent data if none of its dates has a weight above this threshold.
NEGLIGIBLE_WEIGHT = 1e-6


def genre_forecast(
    plays: DataFrame,
    songs: DataFrame,
    start: dt.date,
    days: int = 7,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Predict `forecast_listens` per genre for `days` days from `start`, using the plays before that date.

    A forecast is the genre's share of plays times the total volume for that weekday. Both are exponentially
    weighted averages that exclude spikes. A day's weight halves every `half_life_days`, so bad timestamps in the
    distant past have negligible effect. All genres share the same weekly seasonality, which keeps small ones from
    overfitting. Plays from `start` onwards only populate `actual_listens`, for evaluation.
    """
    counts = materialize(count_plays_by_genre(plays, songs))
    history = counts.filter(F.col("day") < start)
    # Safe to collect: one row per calendar day, regardless of the number of plays.
    volumes = dict(history.groupBy("day").sum("genre_count").collect())
    if not volumes:
        return history.selectExpr(
            "track_genre",
            "day",
            "genre_count AS actual_listens",
            "0D AS forecast_listens",
        )

    weights = _day_weights(volumes, half_life_days)
    weight_table = pa.table({"day": list(weights), "weight": list(weights.values())})
    weighted_plays = F.coalesce(
        F.sum(F.col("weight") * F.col("genre_count")), F.lit(0.0)
    )
    share = weighted_plays / sum(
        weight * volumes[day] for day, weight in weights.items()
    )
    horizon = [start + dt.timedelta(days=offset) for offset in range(days)]
    volume_map = F.create_map(
        *[
            F.lit(x)
            for day in horizon
            for x in (day, _forecast_volume(day, volumes, weights))
        ]
    )
    return (
        history.join(plays.sparkSession.createDataFrame(weight_table), "day", "left")
        .groupBy("track_genre")
        .agg(share.alias("share"))
        .select("*", F.explode(volume_map).alias("day", "volume"))
        .join(counts, ["track_genre", "day"], "left")
        .selectExpr(
            "track_genre",
            "day",
            "coalesce(genre_count, 0) AS actual_listens",
            "share * volume AS forecast_listens",
        )
    )


def _day_weights(
    volumes: Mapping[dt.date, int], half_life_days: float
) -> dict[dt.date, float]:
    """Return an exponential decay weight for each non-spike day. The latest such day has weight 1."""
    last_day = max(volumes)
    recent_median = median_high(
        volume for day, volume in volumes.items() if (last_day - day).days < RECENT_DAYS
    )
    non_spike_days = [
        day for day, volume in volumes.items() if volume <= SPIKE_FACTOR * recent_median
    ]
    reference_day = max(non_spike_days)
    return {
        day: 0.5 ** ((reference_day - day).days / half_life_days)
        for day in non_spike_days
    }


def _forecast_volume(
    target: dt.date, volumes: Mapping[dt.date, int], weights: Mapping[dt.date, float]
) -> float:
    """Return the weighted mean volume for the weekday of `target`, or for all days if it has no recent data."""
    same_weekday = [
        day
        for day, w in weights.items()
        if day.weekday() == target.weekday() and w > NEGLIGIBLE_WEIGHT
    ]
    days = same_weekday or list(weights)
    return fmean([volumes[day] for day in days], [weights[day] for day in days])
