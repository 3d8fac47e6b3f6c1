"""Audio feature models: song clustering, genre classification and popularity regression."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.models.linear_algebra import gram_matrix
from playtally.scratch import materialize

log = logging.getLogger(__name__)

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)


def audio_vectors(songs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `track_id`, `extra_columns` and a standardized `audio` array for songs with no missing audio features.

    Each feature is mean-centred and divided by its population standard deviation; constant features become 0.
    """
    complete_songs = materialize(
        songs.select("track_id", *extra_columns, *AUDIO_FEATURES).dropna(
            subset=list(AUDIO_FEATURES)
        )
    )
    moments = complete_songs.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in AUDIO_FEATURES]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(AUDIO_FEATURES, moments)
    ]
    return complete_songs.select(
        "track_id", *extra_columns, F.array(*scaled_features).alias("audio")
    )


def cluster_songs(
    songs: DataFrame, clusters: int = 8, seed: int = 0, max_iterations: int = 40
) -> DataFrame:
    """Return each song's k-means `cluster_id` and its `distance` from the cluster centroid."""
    vectors = audio_vectors(songs).withColumn(
        "features", array_to_vector(F.col("audio"))
    )
    if vectors.isEmpty():
        return vectors.select(
            "track_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=0.01,
        predictionCol="cluster_id",
    ).fit(vectors)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "K-means used all its %d iterations, so its clusters may not have settled",
            max_iterations,
        )
    assignments = _with_distances(model.transform(vectors).drop("features"))

    # With few distinct vectors, k-means can leave a cluster empty. Fill it with the vector farthest from its centroid.
    used_cluster_ids = assignments.agg(F.collect_set("cluster_id")).first()[0]
    for empty_cluster_id in sorted(set(range(clusters)).difference(used_cluster_ids)):
        outlier = (
            assignments.filter("distance > 1e-9")
            .orderBy(F.desc("distance"), "track_id")
            .first()
        )
        if outlier is None:
            break
        new_cluster_id = F.when(
            F.col("audio") == F.lit(outlier.audio), empty_cluster_id
        ).otherwise(F.col("cluster_id"))
        assignments = _with_distances(
            assignments.withColumn("cluster_id", new_cluster_id)
        )
    return assignments.select("track_id", "cluster_id", "distance")


def predict_genres(songs: DataFrame) -> DataFrame:
    """Return each song's `predicted_genre` using leave-one-out Gaussian naive Bayes.

    The sufficient statistics are a count, a sum and a sum of squares per genre. Subtracting a song's own
    contribution gives exact leave-one-out predictions from a single aggregation.
    """
    vectors = audio_vectors(songs, "track_genre")
    genre_stats = (
        vectors.filter(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(
            F.count("*"),
            F.array(*map(F.sum, _vector_components())),
            F.array(*[F.sum(x * x) for x in _vector_components()]),
        )
    )
    stats_rows = sorted(genre_stats.collect())
    if not stats_rows:
        return vectors.select(
            "track_id", "track_genre", F.col("track_genre").alias("predicted_genre")
        )
    genres, *moments = zip(*stats_rows)
    counts, sums, sums_of_squares = (
        np.array(values, dtype=float).reshape(len(genres), -1) for values in moments
    )

    @F.arrow_udf("string")
    def predict_genre(audio: pa.Array, true_genre: pa.Array) -> pa.Array:
        features = audio.flatten().to_numpy().reshape(len(audio), sums.shape[1])
        labels = true_genre.to_numpy(zero_copy_only=False)
        best_index = np.zeros(len(features), dtype=int)
        best_score = np.full(len(features), -np.inf)
        for index, genre in enumerate(genres):
            in_genre = (labels == genre)[:, None]
            train_count = counts[index] - in_genre
            clipped_count = np.maximum(train_count, 1)
            mean = (sums[index] - in_genre * features) / clipped_count
            # Smooth with one pseudo-observation of the catalogue variance to avoid overconfidence on rare genres.
            variance = (
                sums_of_squares[index]
                - in_genre * features**2
                - train_count * mean**2
                + 1
            ) / clipped_count
            score = np.log(clipped_count[:, 0]) - 0.5 * (
                (features - mean) ** 2 / variance + np.log(variance)
            ).sum(axis=1)
            is_better = (train_count[:, 0] > 0) & (score > best_score)
            best_index[is_better], best_score[is_better] = index, score[is_better]
        return pa.array(genres).take(best_index)

    return vectors.select(
        "track_id",
        "track_genre",
        predict_genre("audio", "track_genre").alias("predicted_genre"),
    )


def expected_popularity(songs: DataFrame) -> DataFrame:
    """Return each song's `expected_popularity` from a least-squares regression of popularity on audio features.

    Uses the minimum-norm solution of the normal equations to handle constant or collinear features.
    """
    vectors = audio_vectors(songs, "popularity")
    terms = [F.lit(1.0), *_vector_components()]
    training = vectors.filter(F.col("popularity").isNotNull())
    gram = gram_matrix(
        training, F.array(*terms, F.col("popularity").cast("double")), len(terms) + 1
    )
    weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-12)[0]
    prediction = sum(term * weight for term, weight in zip(terms, weights.tolist()))
    return vectors.select(
        "track_id", "popularity", prediction.alias("expected_popularity")
    )


def _vector_components(column_name: str = "audio") -> list[Column]:
    return [F.col(column_name)[index] for index in range(len(AUDIO_FEATURES))]


def _with_distances(assignments: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        assignments.groupBy("cluster_id").agg(
            F.array(*map(F.avg, _vector_components())).alias("mean")
        )
    )
    squared_distance = sum(
        (x - mean) ** 2
        for x, mean in zip(_vector_components(), _vector_components("mean"))
    )
    return materialize(
        assignments.join(centroids, "cluster_id")
        .withColumn("distance", F.sqrt(squared_distance))
        .drop("mean")
    )
