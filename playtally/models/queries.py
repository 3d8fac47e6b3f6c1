"""Run the models on a folder of tables. The default cutoffs hold out the last days of the exports for evaluation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.models import (
    audio,
    churn,
    communities,
    embeddings,
    forecast,
    neighbors,
    pagerank,
    recommender,
    recordings,
)
from playtally.sources.tables import open_tables

LAST_WEEK_START = dt.date(2024, 6, 24)
LAST_FORTNIGHT_START = dt.date(2024, 6, 17)


def similar_songs_by_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Find each song's five approximate nearest neighbours by audio features."""
    return neighbors.similar_songs(open_tables(spark, folder).songs())


def cluster_songs_by_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Group the catalogue into eight clusters by audio features, ignoring genre labels."""
    return audio.cluster_songs(open_tables(spark, folder).songs())


def predict_song_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each song's genre from its audio features, to fill in missing labels and flag suspect ones."""
    return audio.predict_genres(open_tables(spark, folder).songs())


def fit_song_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's actual popularity and the popularity predicted from its audio features."""
    return audio.expected_popularity(open_tables(spark, folder).songs())


def track_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's PageRank in the track-to-track transition graph."""
    return pagerank.track_pagerank(open_tables(spark, folder).plays())


def track_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of tracks that are played together, using only play history."""
    return communities.track_communities(open_tables(spark, folder).plays())


def same_recording_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group re-releases of the same recording under different track ids, and sum their plays."""
    tables = open_tables(spark, folder)
    return recordings.recording_groups(tables.songs(), tables.plays())


def learn_track_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn track embeddings from the order of plays in sessions, for radio and related-track features."""
    return embeddings.track_embeddings(open_tables(spark, folder).plays())


def recommend_tracks(
    spark: SparkSession, folder: str, cutoff: dt.date = LAST_WEEK_START
) -> DataFrame:
    """Recommend ten unplayed tracks per user, based on the plays before the cutoff."""
    return recommender.recommend_tracks(
        open_tables(spark, folder).plays().filter(F.col("day") < cutoff)
    )


def predict_listener_churn(
    spark: SparkSession, folder: str, cutoff: dt.date = LAST_FORTNIGHT_START
) -> DataFrame:
    """Predict which users will be inactive for the two weeks from the cutoff, based on the plays before it."""
    return churn.churn_probabilities(open_tables(spark, folder).plays(), cutoff)


def forecast_genre_listens(
    spark: SparkSession, folder: str, cutoff: dt.date = LAST_WEEK_START
) -> DataFrame:
    """Forecast each genre's daily plays for the week from the cutoff, based on the plays before it."""
    tables = open_tables(spark, folder)
    return forecast.genre_forecast(tables.plays(), tables.songs(), cutoff)
