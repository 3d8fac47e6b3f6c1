"""Spectral track embeddings, in which tracks played in similar contexts have similar vectors."""

import logging
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.models.linear_algebra import gram_matrix, multiply_by_matrix
from playtally.models.tiles import EDGES_PER_TILE, TiledGraph, symmetrize_edges
from playtally.operators.sequences import SESSION_GAP_SECONDS, with_following_plays
from playtally.scratch import materialize, releasing_shuffles

log = logging.getLogger(__name__)

STEPS_PER_CYCLE = 3


def track_embeddings(
    plays: DataFrame,
    size: int = 32,
    context: int = 3,
    tolerance: float = 0.05,
    edges_per_task: int = EDGES_PER_TILE,
) -> DataFrame:
    """Compute an `embedding` for every played track, L2-normalised so that a dot product is a cosine similarity.

    The vectors span the leading eigenvectors of the normalised co-occurrence matrix, built over a window of
    `context` plays within a session. They are computed by subspace iteration over tiles of that matrix, so unlike
    with word2vec no machine holds the whole vocabulary. Iteration stops once a cycle's relative change in the
    estimated eigenvalues is at most `tolerance`. `context_weight` is the track's total co-occurrence weight; a track
    that was only ever played alone gets zero weight and a zero vector.
    """
    node = F.xxhash64("track_id")
    with releasing_shuffles(plays.sparkSession):
        edges = symmetrize_edges(
            materialize(
                _cooccurrence_weights(plays.withColumn("track_id", node), context)
            )
        )
        graph = TiledGraph.of(edges, edges.count(), edges_per_task)
        nodes = materialize(_weighted_degrees(graph))
        vectors = _leading_eigenvectors(graph, nodes, size, tolerance).join(
            nodes, "node"
        )

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.when(
        F.col("length") > 0, F.transform("vector", lambda x: x / F.col("length"))
    )
    return (
        plays.select("track_id")
        .distinct()
        .join(vectors.withColumn("length", norm), node == F.col("node"), "left")
        .fillna({"context_weight": 0.0})
        .select(
            "track_id",
            "context_weight",
            normalized.otherwise(F.array_repeat(F.lit(0.0), size)).alias("embedding"),
        )
    )


def _cooccurrence_weights(plays: DataFrame, context: int) -> DataFrame:
    """Compute a `weight` per unordered track pair. Each co-occurrence adds the inverse of its distance in plays."""
    next_tracks = F.array(
        *[F.col(f"next_{offset}.track_id") for offset in range(1, context + 1)]
    )
    return (
        with_following_plays(plays, SESSION_GAP_SECONDS, context)
        .select("track_id", F.posexplode(next_tracks).alias("plays_between", "later"))
        .filter("track_id != later")
        .groupBy(
            F.least("track_id", "later").alias("node"),
            F.greatest("track_id", "later").alias("neighbor"),
        )
        .agg(F.sum(1 / (F.col("plays_between") + 1)).alias("weight"))
    )


def _weighted_degrees(graph: TiledGraph) -> DataFrame:
    """Sum the edge weights of each node."""
    partial_sums = graph.scan(
        lambda chunk: {
            "node": chunk.nodes,
            "weight": np.add.reduceat(chunk.weights, chunk.starts),
        },
        "node bigint, weight double",
    )
    return partial_sums.groupBy("node").agg(F.sum("weight").alias("context_weight"))


def _leading_eigenvectors(
    graph: TiledGraph, nodes: DataFrame, size: int, tolerance: float
) -> DataFrame:
    """Run subspace iteration until the eigenvalues converge, and return each node's `vector`."""
    num_tracks, mean_degree = nodes.agg(F.count("*"), F.avg("context_weight")).first()
    random_signs = F.expr(
        f"transform(sequence(1, {size:d}), axis -> float(signum(xxhash64(node, axis))))"
    )
    scale = _degree_scale_factor(F.col("context_weight"), mean_degree or 0.0)
    vectors = nodes.select("node", scale.alias("scale"), random_signs.alias("vector"))
    base_sq_norm = max(num_tracks, 1)
    eigenvalues = 0.0
    for cycle in count(1):
        for _ in range(STEPS_PER_CYCLE):
            vectors = _step(graph, vectors, size, mean_degree or 0.0)
        vectors, sq_norms = _orthonormalize(materialize(vectors), size)
        previous = eigenvalues
        eigenvalues = (sq_norms / base_sq_norm) ** (0.5 / STEPS_PER_CYCLE)
        base_sq_norm = 1
        change = np.linalg.norm(eigenvalues - previous) / (
            np.linalg.norm(eigenvalues) or 1
        )
        log.info("Cycle %d changed the eigenvalues by %.4f", cycle, change)
        if change <= tolerance:
            return vectors


def _degree_scale_factor(degree: Column, mean_degree: float) -> Column:
    """Return the regularised degree normalisation factor for a track's edges.

    Dividing by the square root of the weighted degree keeps popular tracks from being similar to everything.
    Adding the mean degree prevents a pair of rare tracks from dominating a dimension.
    """
    return 1 / F.sqrt(degree + mean_degree)


def _step(
    graph: TiledGraph, vectors: DataFrame, size: int, mean_degree: float
) -> DataFrame:
    """Multiply the vectors by the normalised matrix. An appended column of ones yields each node's weighted degree."""
    scaled = vectors.selectExpr(
        "node", "array_append(transform(vector, x -> float(x * scale)), 1F) AS value"
    )
    return (
        graph.times(scaled)
        .withColumn("scale", _degree_scale_factor(F.col("value")[size], mean_degree))
        .selectExpr(
            "node",
            "scale",
            f"transform(slice(value, 1, {size:d}), x -> float(x * scale)) AS vector",
        )
    )


def _orthonormalize(vectors: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Return an orthonormal basis of the same span and the Gram matrix eigenvalues, zeroing degenerate dimensions."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix(vectors, F.col("vector").cast("array<double>"), size)
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    whitening = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )
    return (
        vectors.withColumn("vector", multiply_by_matrix("vector", whitening)),
        eigenvalues * is_nonzero,
    )
